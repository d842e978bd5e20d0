SELECT * EXCLUDE (days), if(outflow = 0 OR last_stock < 0, NULL, last_stock * days / outflow) AS days_of_cover
FROM (
    SELECT item, count(*) AS readings,
           coalesce(sum(stock - previous_stock) FILTER (stock > previous_stock), 0) AS inflow,
           coalesce(sum(previous_stock - stock) FILTER (stock < previous_stock), 0) AS outflow,
           arg_max(stock, run_ts) AS last_stock, max(run_ts) FILTER (stock <> previous_stock) AS last_change_ts,
           (epoch_us(max(run_ts)) - epoch_us(min(run_ts))) / 86400e6 AS days
    FROM stock_readings GROUP BY item
)
