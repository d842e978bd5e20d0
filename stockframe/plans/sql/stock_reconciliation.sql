SELECT item, assortment_stock, report_stock, coalesce(report_stock, 0) - coalesce(assortment_stock, 0) AS difference,
       CASE WHEN report_stock IS NULL THEN 'only_assortment' WHEN assortment_stock IS NULL THEN 'only_report'
            ELSE 'differs' END AS status
FROM (SELECT href AS item, coalesce(stock, 0) AS assortment_stock FROM items_by_href WHERE age = 1)
FULL JOIN (SELECT item, coalesce(stock, 0) AS report_stock FROM stock_by_item WHERE age = 1) USING (item)
WHERE difference <> 0
