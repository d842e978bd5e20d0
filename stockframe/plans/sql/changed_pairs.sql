SELECT n.row_id, n.id, n.name, n.code, n.stock AS stock_current, o.stock AS stock_previous
FROM new_report n JOIN old_report o ON o.code = n.code AND o.code <> '' AND o.stock <> n.stock
