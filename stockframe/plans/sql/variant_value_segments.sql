WITH own AS (
    SELECT link_id, row_id, array_to_string([c.value FOR c IN characteristics IF c.value <> ''], ', ') AS text
    FROM cards WHERE is_variant AND text <> ''
),
placed AS (
    SELECT *, (sum(strlen(text) + 2) OVER (PARTITION BY link_id ORDER BY row_id) - strlen(text) - 2)::BIGINT AS start
    FROM own
),
segments AS (
    SELECT link_id, greatest(min(start) - 2, 0) AS byte_offset,
           string_agg(if(start > 0, ', ', '') || text, '' ORDER BY row_id) AS variant_values
    FROM placed GROUP BY link_id, start // 16384
)
SELECT href, id, coalesce(byte_offset, 0) AS byte_offset, coalesce(variant_values, 'No Category') AS variant_values
FROM cards c LEFT JOIN segments s ON s.link_id = c.id
WHERE item_type = 'product'
