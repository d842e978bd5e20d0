SELECT row_id, id, code, (SELECT count(*) FROM requested_items r WHERE r.row_id = i.row_id) AS requests
FROM items i WHERE age = 1
