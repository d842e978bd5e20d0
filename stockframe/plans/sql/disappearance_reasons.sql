SELECT o.row_id, o.id, o.code,
       CASE WHEN o.code IS NULL OR o.code = '' THEN 'no_code'
            WHEN s.id IS NOT NULL THEN if(s.code = o.code, 'left_report', 'recoded')
            WHEN o.id IN (SELECT id FROM item_details) THEN 'unlisted'
            ELSE 'deleted' END AS reason,
       s.code AS new_code
FROM old_report o LEFT JOIN newest_items s ON s.id = o.id
WHERE o.row_id IN (SELECT row_id FROM latest_diff WHERE change = 'Disappeared')
