WITH cells AS (
    SELECT age, id, unnest(['name', 'code', 'path_name', 'archived', 'variants_count', 'folder']) AS field,
           unnest([name, code, path_name, archived::VARCHAR, variants_count::VARCHAR, folder_link]) AS value
    FROM items_by_id
)
SELECT id, field, o.value AS old_value, n.value AS new_value
FROM cells n JOIN cells o USING (id, field)
WHERE n.age = 1 AND o.age = 2 AND n.value IS DISTINCT FROM o.value
