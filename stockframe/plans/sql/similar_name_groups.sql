WITH RECURSIVE words AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size
    FROM (SELECT DISTINCT id, unnest(regexp_extract_all(lower(name), '[^ \t\n\v\f\r]+')) AS word
          FROM newest_items WHERE item_type = 'product')
),
pairs AS MATERIALIZED (
    SELECT a.id, b.id AS partner, 2 * count(*) = a.size + b.size AS same
    FROM words a JOIN words b USING (word)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached(id, other) AS (
    SELECT id, partner FROM pairs
    UNION
    SELECT r.id, p.partner FROM reached r JOIN pairs p ON p.id = r.other
)
SELECT id, min(partner) FILTER (same) AS class_id, count(*) - 1 AS n_links, any_value(least_id) AS group_id
FROM pairs JOIN (SELECT id, min(other) AS least_id FROM reached GROUP BY id) USING (id)
GROUP BY id
HAVING count(*) > 1
