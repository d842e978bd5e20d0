SELECT item, run_ts, row_id, path, name, code, stock_days, stock, category, COLUMNS('^price_')
FROM enriched_stock WHERE age = 1
