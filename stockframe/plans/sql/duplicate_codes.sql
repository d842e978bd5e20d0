SELECT run_ts, code, count(*) AS row_count, count(DISTINCT id) AS distinct_ids, min(stock) AS min_stock,
       max(stock) AS max_stock, count(DISTINCT stock) > 1 AS always_changed
FROM reports WHERE code <> '' GROUP BY ALL HAVING count(*) > 1
