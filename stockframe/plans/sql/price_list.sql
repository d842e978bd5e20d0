SELECT row_id, id, code, coalesce(sale_prices[1].value, 0) / 100 AS first_price, COLUMNS('^price_')
FROM items WHERE age = 1
