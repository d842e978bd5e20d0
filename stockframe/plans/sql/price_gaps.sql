SELECT id, code, stock, price_type, price, price_retail,
       CASE WHEN price IS NULL THEN 'missing' WHEN price <= 0 THEN 'not_positive'
            WHEN price_type IN ('small_wholesale', 'medium_wholesale') AND price > price_retail
                 AND price_retail > 0 THEN 'above_retail' END AS problem
FROM newest_items JOIN item_prices USING (row_id)
WHERE stock > 0 AND problem IS NOT NULL
