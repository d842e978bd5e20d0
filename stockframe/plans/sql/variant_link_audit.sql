SELECT v.id, v.code, v.link_id AS parent_id,
       CASE WHEN v.link_id IS NULL THEN 'no_link' WHEN p.id IS NULL THEN 'parent_missing'
            ELSE 'parent_not_base' END AS problem
FROM newest_items v LEFT JOIN newest_items p ON p.id = v.link_id
WHERE v.is_variant AND p.is_base IS NOT true
UNION ALL BY NAME
SELECT * FROM (
    SELECT id, code, 'count_differs' AS problem, coalesce(variants_count, 0)::BIGINT AS declared_count,
           (SELECT count(*) FROM newest_items v WHERE v.is_variant AND v.link_id = p.id) AS found_count
    FROM newest_items p WHERE NOT is_variant
) WHERE declared_count <> found_count
