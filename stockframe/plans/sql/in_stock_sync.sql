WITH latest AS (SELECT * EXCLUDE (run_ts, age, row_id) FROM in_stock_reports WHERE age = 1),
earlier AS (SELECT code, stock FROM in_stock_reports WHERE age = 2)
SELECT * FROM latest
UNION ALL BY NAME
SELECT n.*, 'New' AS change FROM latest n ANTI JOIN earlier o ON o.code = n.code AND o.code <> ''
WHERE (SELECT yes FROM has_old_report)
UNION ALL BY NAME
SELECT o.*, 'Disappeared' AS change FROM earlier o ANTI JOIN latest n ON o.code = n.code AND n.code <> ''
UNION ALL BY NAME
SELECT n.* EXCLUDE (stock), n.stock AS stock_current, o.stock AS stock_previous, 'Stock Changed' AS change
FROM latest n JOIN earlier o ON o.code = n.code AND o.code <> '' AND o.stock <> n.stock
