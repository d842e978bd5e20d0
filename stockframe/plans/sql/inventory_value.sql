WITH on_hand AS (
    SELECT top_folder AS folder, coalesce(named_category, 'dNf') AS grade, s.stock, prices
    FROM stock_by_item s LEFT JOIN cards c ON c.href = s.item
    WHERE age = 1 AND s.stock > 0
)
SELECT CASE WHEN folder IS NULL THEN 'total' WHEN grade IS NULL THEN 'folder' ELSE 'category' END AS level,
       coalesce(folder, '') AS top_folder, coalesce(grade, '') AS category, count(*) AS item_count,
       sum(stock) AS units, count(*) FILTER (coalesce(prices[1], 0) = 0) AS unpriced_items,
       coalesce(sum(stock * prices[1]), 0) AS value_retail,
       coalesce(sum(stock * prices[2]), 0) AS value_marketplace,
       coalesce(sum(stock * prices[3]), 0) AS value_small_wholesale,
       coalesce(sum(stock * prices[4]), 0) AS value_medium_wholesale
FROM on_hand GROUP BY ROLLUP (folder, grade) HAVING count(*) > 0
