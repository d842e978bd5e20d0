WITH grid AS (
    SELECT item, run_ts, next_run_ts, coalesce(stock > 0, false) AS stocked,
           max(run_no) FILTER (stock > 0) OVER w AS last_stocked_run,
           last_value(if(stock > 0, stock, NULL) IGNORE NULLS) OVER w AS stock_before
    FROM (FROM (SELECT DISTINCT item FROM stock_by_item), stock_runs) LEFT JOIN stock_by_item USING (item, run_ts)
    WINDOW w AS (PARTITION BY item ORDER BY run_no)
)
SELECT item, min(run_ts) AS out_from, last(next_run_ts ORDER BY run_ts) AS back_at, count(*)::INT AS runs_out,
       stock_before
FROM grid WHERE NOT stocked AND last_stocked_run IS NOT NULL
GROUP BY item, last_stocked_run, stock_before
