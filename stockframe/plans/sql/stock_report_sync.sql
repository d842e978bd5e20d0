SELECT strftime(run_ts, 'Export_%Y%m%d_%H%M%S') AS sheet, row_id, path, name, category, code, stock_days,
       stock, COLUMNS('^price_'),
       CASE WHEN NOT EXISTS (FROM stock_lines WHERE age = 2) THEN ''
            WHEN min(age) OVER w < max(age) OVER w OR row_id < max(row_id) OVER w THEN ''
            WHEN age = 1 THEN 'New'
            ELSE 'Disappeared' END AS change
FROM enriched_stock WHERE age <= 2
WINDOW w AS (PARTITION BY path)
