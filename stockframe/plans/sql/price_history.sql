SELECT id, run_ts, price_type, lag(run_ts) OVER w AS previous_run_ts, lag(price) OVER w AS old_price,
       price AS new_price, price / nullif(lag(price) OVER w, 0) AS ratio
FROM items_by_id JOIN item_prices USING (row_id)
WINDOW w AS (PARTITION BY id, price_type ORDER BY run_ts)
QUALIFY previous_run_ts IS NOT NULL AND old_price IS DISTINCT FROM new_price
