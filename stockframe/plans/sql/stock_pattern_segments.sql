WITH sightings AS (
    SELECT item, run_no, greatest(last_value(stock IGNORE NULLS) OVER (PARTITION BY item ORDER BY run_no), 0) AS level
    FROM stock_by_item JOIN stock_runs USING (run_ts)
),
behaviour AS (
    SELECT item, (SELECT count(*) FROM stock_runs) - min(run_no) + 1 AS runs_watched,
           count(*) FILTER (level > 0) AS runs_in_stock,
           count(fall) FILTER (level > 0) AS chances, count(*) FILTER (fall > 0) AS sales,
           coalesce(sum(fall) FILTER (fall > 0), 0) AS units_sold, chances / nullif(sales, 0) AS runs_per_sale,
           round(var_pop(fall) FILTER (fall > 0) / avg(fall) FILTER (fall > 0) ** 2, 9) AS size_variation,
           arg_max(level, run_no) AS last_stock
    FROM (SELECT *, level - lead(level) OVER (PARTITION BY item ORDER BY run_no) AS fall FROM sightings)
    GROUP BY item
)
SELECT * EXCLUDE (chances),
       CASE WHEN runs_watched = 1 OR (chances = 0 AND last_stock > 0) THEN 'too_new'
            WHEN runs_in_stock = 0 THEN 'never_stocked'
            WHEN sales = 0 THEN 'dead_stock'
            WHEN runs_per_sale < 1.32 THEN if(size_variation < 0.49, 'steady_seller', 'erratic_seller')
            ELSE if(size_variation < 0.49, 'rare_mover', 'lumpy_mover') END AS segment
FROM behaviour
