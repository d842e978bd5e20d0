SELECT row_id, id, name, code, stock FROM new_report
UNION ALL BY NAME
SELECT row_id, id, name, code, stock, change FROM latest_diff WHERE change IN ('New', 'Disappeared')
UNION ALL BY NAME
SELECT n.row_id, n.id, n.name, n.code, n.stock AS stock_current, o.stock AS stock_previous,
       'Stock Changed' AS change
FROM new_report n JOIN old_report o ON o.code = n.code AND o.code <> '' AND o.stock <> n.stock
