SELECT row_id, coalesce(code, '') AS code, coalesce(name, '') AS name, folder_href, root_href, depth
FROM filed_items i LEFT JOIN rooted r ON r.href = i.folder_href
WHERE age = 1
