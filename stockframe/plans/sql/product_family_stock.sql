SELECT v.link_id AS product_id, p.name AS product_name, count(*) AS variants,
       count(*) FILTER (v.stock > 0) AS variants_in_stock, coalesce(sum(v.stock), 0) AS stock,
       coalesce(sum(v.reserve), 0) AS reserve, coalesce(sum(v.in_transit), 0) AS in_transit,
       min(v.price_retail) FILTER (v.price_retail > 0) AS min_retail,
       max(v.price_retail) FILTER (v.price_retail > 0) AS max_retail
FROM newest_items v LEFT JOIN newest_items p ON p.id = v.link_id
WHERE v.is_variant AND v.link_id IS NOT NULL
GROUP BY v.link_id, p.name
