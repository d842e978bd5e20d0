SELECT row_id, id, code, name, link_id AS parent_id FROM items WHERE age = 1 AND is_variant
