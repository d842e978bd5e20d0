WITH cells AS (
    SELECT run_ts, coalesce(item_type, '') AS item_type,
           unnest(['id', 'name', 'code', 'path_name', 'characteristics', 'sale_prices', 'barcodes',
                   'stock', 'stock_days']) AS field,
           unnest([id = '', name = '', code = '', path_name = '', len(characteristics) = 0, len(sale_prices) = 0,
                   len(barcodes) = 0, stock < stock, stock_days < stock_days]) AS is_empty
    FROM items
)
SELECT run_ts, item_type, field, count(*) AS row_count, count(*) FILTER (is_empty IS NULL) AS null_count,
       count(*) FILTER (is_empty) AS empty_count, count(*) FILTER (NOT is_empty) / count(*) AS filled_share
FROM cells GROUP BY ALL
