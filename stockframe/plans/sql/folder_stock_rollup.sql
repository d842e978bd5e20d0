SELECT above AS folder_href, count(row_id) FILTER (depth = 0) AS own_items, count(row_id) AS subtree_items,
       count(*) FILTER (stock > 0) AS subtree_in_stock, coalesce(sum(stock), 0) AS subtree_stock
FROM climbs c
LEFT JOIN (FROM filed_items SEMI JOIN items_by_href USING (row_id) WHERE age = 1) i ON i.folder_href = c.href
GROUP BY above
