SELECT path,
       CASE WHEN days < 30 THEN 'under_30' WHEN days < 90 THEN '30_to_90' WHEN days < 180 THEN '90_to_180'
            ELSE 'from_180' END AS band,
       count(*) AS item_count, sum(stock) AS units, sum(days * stock) / sum(stock) AS mean_days,
       sum(stock) / any_value(path_units) AS unit_share
FROM (SELECT *, coalesce(stock_days, 0) AS days, sum(stock) OVER (PARTITION BY path) AS path_units
      FROM stock_by_item WHERE age = 1 AND stock > 0)
GROUP BY ALL
