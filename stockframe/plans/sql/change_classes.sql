WITH pairs AS (
    SELECT code, n.stock AS new_stock, o.stock AS old_stock
    FROM new_report n JOIN old_report o USING (code) WHERE code <> '' AND o.stock <> n.stock
)
SELECT code, stock,
       (SELECT count(*) FROM new_report n WHERE n.code = c.code AND n.stock = c.stock) AS current_rows,
       (SELECT count(*) FROM old_report o WHERE o.code = c.code AND o.stock = c.stock) AS previous_rows,
       (SELECT count(*) FROM old_report o WHERE o.code = c.code AND o.stock <> c.stock) AS links,
       (SELECT count(*) FROM pairs p WHERE p.code = c.code AND p.new_stock = c.stock) AS pairs
FROM (SELECT code, new_stock AS stock FROM pairs UNION SELECT code, old_stock FROM pairs) c
