WITH RECURSIVE marks AS (
    SELECT id, 'code ' || code AS mark FROM newest_items WHERE code <> ''
    UNION
    SELECT id, 'ean ' || ean FROM (SELECT id, unnest(eans) AS ean FROM newest_items)
    WHERE regexp_full_match(ean, '[0-9]{13}')
),
ties AS MATERIALIZED (
    SELECT DISTINCT a.id, b.id AS other FROM marks a JOIN marks b ON a.mark = b.mark AND a.id <> b.id
),
reached AS (
    SELECT id, id AS other FROM ties
    UNION
    SELECT r.id, t.other FROM reached r JOIN ties t ON t.id = r.other
)
SELECT id, code, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached JOIN newest_items USING (id) GROUP BY ALL
