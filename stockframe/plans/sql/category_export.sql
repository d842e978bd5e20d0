SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY first_row, row_id) AS line_no,
       row_id, coalesce(path_name, 'Unknown') AS category, coalesce(name, 'No Name') AS name,
       coalesce(variant_values, 'No Category') AS variant_values, coalesce(code, 'No Code') AS code,
       coalesce(sale_prices[1].value, 0) / 100 AS price, stock
FROM (SELECT *, min(row_id) OVER (PARTITION BY request_id, coalesce(path_name, 'Unknown')) AS first_row
      FROM requested_items WHERE depth = 0 AND stock > 0) i
LEFT JOIN variant_texts v ON v.link_id = i.id
