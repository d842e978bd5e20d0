SELECT row_id, id, code, name, stock, reserve, in_transit FROM items WHERE age = 1 AND stock > 0
