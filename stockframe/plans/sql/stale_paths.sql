SELECT i.href, code, path_name, r.path AS tree_path,
       CASE WHEN n.href IS NULL THEN 'unknown_folder' WHEN r.href IS NULL THEN 'unreachable_folder'
            WHEN path_name IS NULL THEN 'no_path' WHEN path_name <> r.path THEN 'differs' END AS problem
FROM items_by_href i LEFT JOIN nodes n ON n.href = folder_link LEFT JOIN rooted r ON r.href = folder_link
WHERE age = 1 AND NOT is_variant AND folder_link IS NOT NULL AND problem IS NOT NULL
