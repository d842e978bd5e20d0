WITH counted AS (
    SELECT age, href, folder_href, coalesce(stock, 0) AS stock
    FROM filed_items SEMI JOIN items_by_href USING (row_id)
),
changes AS (
    SELECT if(n.href IS NULL, o.folder_href, n.folder_href) AS href, o.stock AS old_stock, n.stock AS new_stock
    FROM (FROM counted WHERE age = 1) n FULL JOIN (FROM counted WHERE age = 2) o ON n.href = o.href
    WHERE o.stock IS DISTINCT FROM n.stock
)
SELECT above AS folder_href, count(*) FILTER (old_stock IS NULL) AS new_items,
       count(*) FILTER (new_stock IS NULL) AS disappeared_items,
       count(*) FILTER (old_stock <> new_stock) AS changed_items,
       sum(coalesce(new_stock, 0) - coalesce(old_stock, 0)) AS stock_delta
FROM changes JOIN climbs USING (href)
GROUP BY above
