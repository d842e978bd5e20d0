WITH listings AS (SELECT * FROM (SELECT id, unnest(things) AS serial FROM newest_items) WHERE serial <> ''),
counts AS (
    SELECT id, count(*) AS all_serials, count(DISTINCT serial) AS unique_serials,
           count(DISTINCT serial) FILTER (elsewhere) AS common_serials
    FROM (SELECT *, EXISTS (FROM listings o WHERE o.serial = l.serial AND o.id <> l.id) AS elsewhere FROM listings l)
    GROUP BY id
)
SELECT * FROM (
    SELECT id, code, coalesce(stock, 0) AS stock, coalesce(all_serials, 0) AS listed,
           coalesce(unique_serials, 0) AS distinct_serials, coalesce(common_serials, 0) AS shared_serials
    FROM newest_items LEFT JOIN counts USING (id) WHERE things IS NOT NULL
) WHERE distinct_serials <> stock OR listed <> distinct_serials OR shared_serials > 0
