WITH days AS (
    SELECT unnest(generate_series(min(run_ts)::DATE, max(run_ts)::DATE, INTERVAL 1 DAY))::DATE AS stock_date
    FROM stock_runs
)
SELECT stock_date, path, run_ts, count(*) AS item_count, count(*) FILTER (stock > 0) AS in_stock,
       sum(coalesce(stock, 0)) AS units, run_ts::DATE < stock_date AS carried
FROM (SELECT *, (SELECT max(run_ts) FROM stock_runs WHERE run_ts::DATE <= stock_date) AS run_ts FROM days)
JOIN stock_by_item USING (run_ts)
GROUP BY stock_date, path, run_ts
