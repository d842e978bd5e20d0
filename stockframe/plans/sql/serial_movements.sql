WITH holders AS (
    SELECT serial, string_agg(id, ',' ORDER BY id) FILTER (age = 2) AS before,
           string_agg(id, ',' ORDER BY id) FILTER (age = 1) AS after
    FROM (SELECT DISTINCT age, id, unnest(things) AS serial FROM items_by_id)
    WHERE serial <> '' GROUP BY serial
)
SELECT serial, CASE WHEN before IS NULL THEN 'arrived' WHEN after IS NULL THEN 'left' ELSE 'moved' END AS movement,
       coalesce(before, '') AS old_ids, coalesce(after, '') AS new_ids
FROM holders WHERE before IS DISTINCT FROM after
