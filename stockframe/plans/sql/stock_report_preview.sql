SELECT row_id, strict_path AS path, name, coalesce(named_category, 'Unknown') AS category, code,
       stock_days, stock, COLUMNS('^price_')
FROM enriched_stock
WHERE row_id IN (SELECT row_id FROM stock_lines WHERE age = 1 ORDER BY row_id LIMIT 5)
