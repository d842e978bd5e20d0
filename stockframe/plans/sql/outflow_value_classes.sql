WITH falls AS (
    SELECT item, run_ts, greatest(lag(stock) OVER (PARTITION BY item ORDER BY run_ts) - stock, 0) AS fall
    FROM stock_by_item SEMI JOIN stock_runs USING (run_ts) WHERE stock IS NOT NULL
),
offers AS (
    SELECT href, run_ts, if(price_retail > 0, price_retail, NULL) AS price
    FROM items_by_href SEMI JOIN catalog_runs USING (run_ts)
),
valued AS (
    SELECT item, sum(fall) AS outflow, coalesce(sum(fall) FILTER (price IS NULL), 0) AS unpriced_outflow,
           coalesce(sum(fall * price ORDER BY f.run_ts), 0) AS outflow_value
    FROM falls f ASOF LEFT JOIN offers o ON o.href = f.item AND o.run_ts <= f.run_ts
    GROUP BY item
)
SELECT *, coalesce(sum(outflow_value) OVER greater, 0) / nullif(sum(outflow_value) OVER (), 0) AS share_above,
       CASE WHEN share_above < 0.8 THEN 'A' WHEN share_above < 0.95 THEN 'B' ELSE 'C' END AS value_class
FROM valued
WINDOW greater AS (ORDER BY outflow_value DESC GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
