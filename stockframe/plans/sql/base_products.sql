SELECT row_id, id, code, name, path_name, variants_count FROM items WHERE age = 1 AND is_base
