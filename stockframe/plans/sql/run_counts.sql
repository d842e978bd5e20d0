WITH marked_runs AS (SELECT run_ts FROM run_markers WHERE feed = 'assortment'),
runs AS (
    SELECT run_ts, run_ts IN (FROM marked_runs) AS marked
    FROM (SELECT run_ts FROM assortment UNION FROM marked_runs)
)
SELECT run_ts, marked, count(row_id) AS rows_fetched, count(*) FILTER (is_base) AS base_products,
       count(*) FILTER (is_variant) AS variants, count(*) FILTER (is_base OR is_variant) AS rows_reported,
       count(*) FILTER (NOT is_base AND NOT is_variant) AS rows_left_out,
       count(*) FILTER (stock > 0) AS in_stock, count(DISTINCT id) AS distinct_ids,
       marked AND count(row_id) > 0 AS publishable
FROM runs LEFT JOIN items USING (run_ts)
GROUP BY run_ts, marked
