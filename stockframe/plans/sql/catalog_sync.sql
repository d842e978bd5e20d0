WITH fetched AS (
    SELECT *, json_extract(element, '$.salePrices[*]') AS entries,
           [b ->> 'ean13' FOR b IN json_extract(element, '$.barcodes[*]') IF (b ->> 'ean13') IS NOT NULL] AS eans
    FROM page_items WHERE run_ts = (SELECT max(run_ts) FROM page_fetches)
),
parents AS (
    SELECT id, path_name FROM fetched WHERE variants_count > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scan_id DESC, page_offset DESC, page_index DESC) = 1
),
report AS (
    SELECT coalesce(if(item_type = 'variant', p.path_name, i.path_name), '') AS path, name,
           coalesce(element ->> '$.characteristics[0].value', 'base') AS category, code,
           coalesce((element ->> 'stockDays')::DOUBLE, 0) AS stock_days, coalesce(stock, 0) AS stock, i.id,
           coalesce(array_to_string(if(len(eans) > 0, eans, json_keys(element, '$.barcodes[0]')), ','), '') AS ean13,
           [[coalesce((e ->> 'value')::DOUBLE, 0) / 100 FOR e IN entries IF (e ->> '$.priceType.name') = t][-1]
            FOR t IN ['Цена розница', 'Цена маркетплейс', 'Цена мелкий опт', 'Цена средний опт']] AS prices
    FROM fetched i LEFT JOIN parents p ON p.id = i.link_id
    WHERE item_type = 'variant' OR variants_count > 0
),
baseline AS (SELECT code, stock FROM checked_baseline WHERE status = 'valid'),
labelled AS (
    SELECT * EXCLUDE (prices), prices[1] AS price_retail, prices[2] AS price_marketplace,
           prices[3] AS price_small_wholesale, prices[4] AS price_medium_wholesale,
           CASE WHEN NOT EXISTS (FROM baseline b WHERE b.code = r.code) THEN 'New'
                WHEN code IN (SELECT code FROM report a JOIN baseline b USING (code)
                              WHERE a.stock IS DISTINCT FROM b.stock) THEN 'Stock Changed'
                ELSE '' END AS change
    FROM report r
    UNION ALL BY NAME
    SELECT code, stock, 'Disappeared' AS change FROM baseline ANTI JOIN report USING (code)
)
SELECT *, MAP {'New': 'C6EFCE', 'Disappeared': 'FFC7CE', 'Stock Changed': 'FFEB9C'}[change] AS highlight
FROM labelled
