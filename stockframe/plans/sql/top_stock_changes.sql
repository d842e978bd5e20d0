WITH moves AS (
    SELECT item, if(n.row_id IS NULL, o.code, n.code) AS code, coalesce(n.top_folder, o.top_folder) AS top_folder,
           coalesce(o.stock, 0) AS old_stock, coalesce(n.stock, 0) AS new_stock, new_stock - old_stock AS delta,
           if(delta > 0, 'up', 'down') AS direction
    FROM (FROM stock_by_item WHERE age = 1) n FULL JOIN (FROM stock_by_item WHERE age = 2) o USING (item)
)
SELECT *, row_number() OVER (PARTITION BY top_folder, direction ORDER BY abs(delta) DESC, item)::INT AS place
FROM moves WHERE delta <> 0
QUALIFY place <= 10
