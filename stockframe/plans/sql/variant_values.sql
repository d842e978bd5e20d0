SELECT href, id, name, coalesce(variant_count, 0) AS variant_count,
       coalesce(variant_values, 'No Category') AS variant_values
FROM cards c LEFT JOIN variant_texts v ON v.link_id = c.id
WHERE item_type = 'product'
