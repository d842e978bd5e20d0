SELECT l.run_ts, l.id, l.row_id, l.code, l.name, l.stock, count(*) AS copies,
       bool_or(i.stock IS DISTINCT FROM l.stock) AS stock_conflict
FROM items_by_id l JOIN items i USING (run_ts, id)
GROUP BY ALL
