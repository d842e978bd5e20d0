WITH RECURSIVE

-- Runs. Age 1 is the newest; finished runs are numbered from 1, oldest first.
all_runs AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY run_ts DESC) AS age
    FROM (SELECT 'assortment' AS feed, run_ts FROM assortment
          UNION SELECT 'stock_rows', run_ts FROM stock_rows)
),
finished_runs AS (
    SELECT feed, run_ts, row_number() OVER w AS run_no, lead(run_ts) OVER w AS next_run_ts
    FROM all_runs SEMI JOIN run_markers USING (feed, run_ts)
    WINDOW w AS (PARTITION BY feed ORDER BY run_ts)
),
catalog_runs AS (SELECT * EXCLUDE (feed) FROM finished_runs WHERE feed = 'assortment'),
stock_runs AS (SELECT * EXCLUDE (feed) FROM finished_runs WHERE feed = 'stock_rows'),

-- Listed items and item cards, with their links and lists flattened.
flattened AS MATERIALIZED (
    SELECT *, prices[1] AS price_retail, prices[2] AS price_marketplace,
           prices[3] AS price_small_wholesale, prices[4] AS price_medium_wholesale,
           coalesce(array_to_string(if(len(eans) > 0, eans, map_keys(barcodes[1])), ','), '') AS ean13
    FROM (
        SELECT *, meta.href AS href, meta.type AS item_type,
               product_folder.meta.href AS folder_link, product.meta.href AS product_link,
               string_split(product.meta.href, '/')[-1] AS link_id,
               coalesce(meta.type = 'variant', false) AS is_variant,
               coalesce(variants_count > 0, false) AS is_base,
               coalesce(characteristics[1].value, 'base') AS first_category,
               list_filter(characteristics, lambda c: c.name = 'Категория')[1].value AS named_category,
               [b['ean13'] FOR b IN barcodes IF b['ean13'] IS NOT NULL] AS eans,
               [[coalesce(p.value, 0) / 100 FOR p IN sale_prices IF p.price_type.name = t][-1]
                FOR t IN ['Цена розница', 'Цена маркетплейс', 'Цена мелкий опт', 'Цена средний опт']] AS prices
        FROM (SELECT * FROM assortment UNION ALL BY NAME SELECT * FROM item_details)
    )
),
items AS (SELECT f.*, age FROM flattened f JOIN all_runs r ON feed = 'assortment' AND f.run_ts = r.run_ts),
items_by_id AS (
    SELECT * FROM items WHERE id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY run_ts, id)
),
items_by_href AS (
    SELECT * FROM items WHERE href IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY run_ts, href)
),
newest_items AS (SELECT * FROM items_by_id WHERE age = 1),
item_prices AS (
    SELECT row_id, unnest(['retail', 'marketplace', 'small_wholesale', 'medium_wholesale']) AS price_type,
           unnest(prices) AS price
    FROM items
),
cards AS (
    SELECT * FROM flattened WHERE run_ts IS NULL AND href IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY href)
),
variant_texts AS (
    SELECT link_id, count(*) AS variant_count,
           nullif(array_to_string(flatten(list([c.value FOR c IN characteristics IF c.value <> '']
                                               ORDER BY row_id)), ', '), '') AS variant_values
    FROM cards WHERE is_variant GROUP BY link_id
),

-- The catalog report of every run, and its diffs.
catalog_rows AS (
    SELECT i.run_ts, i.age, i.row_id, i.is_variant OR i.is_base AS reported,
           coalesce(if(i.is_variant, p.path_name, i.path_name), '') AS path,
           i.name, i.first_category AS category, i.code, coalesce(i.stock_days, 0) AS stock_days,
           coalesce(i.stock, 0) AS stock, i.id, i.ean13, i.price_retail, i.price_marketplace,
           i.price_small_wholesale, i.price_medium_wholesale
    FROM items i
    LEFT JOIN (SELECT * FROM items WHERE is_base
               QUALIFY row_id = max(row_id) OVER (PARTITION BY run_ts, id)) p
           ON p.run_ts = i.run_ts AND p.id = i.link_id
),
reports AS (SELECT * EXCLUDE (reported) FROM catalog_rows WHERE reported),
new_report AS (SELECT * EXCLUDE (age) FROM reports WHERE age = 1),
old_report AS (SELECT * EXCLUDE (age) FROM reports WHERE age = 2),
has_old_report AS (SELECT count(*) > 0 AS yes FROM all_runs WHERE feed = 'assortment' AND age = 2),
latest_diff AS (
    SELECT n.*,
           CASE WHEN NOT (SELECT yes FROM has_old_report) THEN ''
                WHEN NOT EXISTS (FROM old_report o WHERE o.code = n.code AND o.code <> '') THEN 'New'
                WHEN code IN (SELECT code FROM new_report a JOIN old_report b USING (code)
                              WHERE a.stock <> b.stock) THEN 'Stock Changed'
                ELSE '' END AS change
    FROM new_report n
    UNION ALL BY NAME
    SELECT row_id, code, stock, 'Disappeared' AS change FROM old_report o
    WHERE NOT EXISTS (FROM new_report n WHERE n.code = o.code AND n.code <> '')
),
finished_reports AS (SELECT * EXCLUDE (age) FROM reports JOIN catalog_runs USING (run_ts)),
all_diffs AS (
    SELECT n.* EXCLUDE (run_no, next_run_ts),
           CASE WHEN run_no = 1 THEN ''
                WHEN NOT EXISTS (FROM finished_reports o
                                 WHERE o.next_run_ts = n.run_ts AND o.code = n.code AND o.code <> '') THEN 'New'
                WHEN EXISTS (FROM finished_reports a JOIN finished_reports b USING (code)
                             WHERE a.run_ts = b.next_run_ts AND a.stock <> b.stock
                               AND a.run_ts = n.run_ts AND a.code = n.code)
                    THEN 'Stock Changed'
                ELSE '' END AS change
    FROM finished_reports n
    UNION ALL BY NAME
    SELECT next_run_ts AS run_ts, row_id, code, stock, 'Disappeared' AS change FROM finished_reports o
    WHERE next_run_ts IS NOT NULL
      AND NOT EXISTS (FROM finished_reports n WHERE n.run_ts = o.next_run_ts AND n.code = o.code AND n.code <> '')
),
in_stock_reports AS (
    SELECT i.run_ts, i.age, i.row_id, if(i.is_variant, c.path_name, i.path_name) AS path, i.name,
           coalesce(i.named_category, 'base') AS category, i.code, coalesce(i.stock_days, 0) AS stock_days,
           i.stock, i.price_retail, i.price_marketplace, i.price_small_wholesale, i.price_medium_wholesale
    FROM items i LEFT JOIN cards c ON c.href = i.product_link
    WHERE i.stock > 0 AND (NOT i.is_variant OR c.href IS NOT NULL)
),

-- The stock report.
stock_lines AS MATERIALIZED (
    SELECT DISTINCT s.run_ts, age, row_id, name, code, stock, stock_days,
           string_split(meta.href, '?')[1] AS item, folder.name AS leaf,
           concat(folder.path_name, '/', folder.name) AS path,
           folder.path_name || '/' || folder.name AS strict_path,
           if(folder.path_name <> '', string_split(folder.path_name, '/')[1],
              coalesce(folder.name, '')) AS top_folder
    FROM stock_rows s JOIN all_runs r ON feed = 'stock_rows' AND s.run_ts = r.run_ts
),
stock_by_item AS (
    SELECT * FROM stock_lines WHERE item IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY run_ts, item)
),
stock_readings AS (
    SELECT item, run_ts, stock, lag(run_ts) OVER w AS previous_run_ts, lag(stock) OVER w AS previous_stock
    FROM stock_by_item WHERE stock IS NOT NULL
    WINDOW w AS (PARTITION BY item ORDER BY run_ts)
),
enriched_stock AS (
    SELECT s.* REPLACE (coalesce(s.stock, 0) AS stock, coalesce(s.stock_days, 0) AS stock_days),
           c.named_category, coalesce(c.named_category, 'dNf') AS category, c.price_retail,
           c.price_marketplace, c.price_small_wholesale, c.price_medium_wholesale
    FROM stock_lines s JOIN cards c ON c.href = s.item
),

-- Folders. A climb pairs a folder with itself and with each folder above it.
folder_rows AS MATERIALIZED (
    SELECT row_id, meta.href AS href, name, product_folder.meta.href AS parent_href,
           max(row_id) OVER (PARTITION BY meta.href) = row_id AND meta.href IS NOT NULL AS counts
    FROM folders
),
nodes AS (SELECT * EXCLUDE (counts) FROM folder_rows WHERE counts),
climbs AS (
    SELECT href, href AS above, parent_href AS beyond, 0 AS depth, [href] AS visited,
           coalesce(name, '') AS path, [row_id] AS sort_key
    FROM nodes
    UNION ALL
    SELECT c.href, n.href, n.parent_href, depth + 1, list_append(visited, n.href),
           coalesce(n.name, '') || '/' || path, list_prepend(n.row_id, sort_key)
    FROM climbs c JOIN nodes n ON n.href = c.beyond
    WHERE NOT list_contains(visited, n.href)
),
rooted AS (SELECT href, above AS root_href, depth, path, sort_key FROM climbs WHERE beyond IS NULL),
filed_items AS (
    SELECT i.*, if(i.is_variant, p.folder_link, i.folder_link) AS folder_href
    FROM items i LEFT JOIN items_by_href p ON p.run_ts = i.run_ts AND p.href = i.product_link
),
requested_items AS (
    SELECT request_id, coalesce(n.name, '') || strftime(requested_at, '_%Y-%m-%d_%H-%M-%S') AS label,
           c.depth, i.*,
           coalesce(array_to_string([regexp_replace(coalesce(b['ean13'], ''), '[^0-9]', '', 'g')
                                     FOR b IN barcodes], ', '), '') AS barcode
    FROM export_requests r
    JOIN nodes n ON n.href = r.folder_href
    JOIN climbs c ON c.above = r.folder_href AND (include_subfolders OR c.depth = 0)
    JOIN filed_items i ON i.folder_href = c.href AND i.age = 1
),

-- Raw pages. A fault is a value whose JSON type does not fit the field that it stands in.
judged_fetches AS MATERIALIZED (
    SELECT DISTINCT *, coalesce(status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT', false) AS good
    FROM page_fetches
),
good_fetches AS MATERIALIZED (
    SELECT * EXCLUDE (body), try_cast(body AS JSON) AS body FROM judged_fetches WHERE good
),
accepted_fetches AS (
    SELECT * FROM good_fetches
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY run_ts, scan_id, page_offset)
),
elements AS MATERIALIZED (
    SELECT run_ts, scan_id, page_offset, fetch_id,
           unnest(range(len(parts)))::INT AS page_index, coalesce(unnest(parts), 'null') AS element
    FROM (SELECT *, json_extract(body, '$.rows[*]') AS parts FROM accepted_fetches)
),
typed_places(pattern, json_types) AS (
    VALUES ('archived', ['BOOLEAN']),
           ('variantsCount', ['BIGINT', 'UBIGINT']),
           ('stock|stockDays|reserve|inTransit|quantity|salePrices\[\d+\]\.value', ['BIGINT', 'UBIGINT', 'DOUBLE']),
           ('characteristics|salePrices|barcodes|things', ['ARRAY']),
           ('meta|product(Folder)?(\.meta)?', ['OBJECT']),
           ('(characteristics|salePrices|barcodes)\[\d+\]|salePrices\[\d+\]\.priceType', ['OBJECT'])
),
checked_elements AS MATERIALIZED (
    SELECT *,
           if(json_type(element) <> 'OBJECT', 'not_object',
              (SELECT min(regexp_extract(t.fullkey, '\w+'))
               FROM json_tree(element) t, typed_places
               WHERE regexp_full_match(t.fullkey, '\$\.(' || pattern || ')')
                 AND t.type <> 'NULL' AND NOT list_contains(json_types, t.type))) AS reason
    FROM elements
),
page_items AS MATERIALIZED (
    SELECT * EXCLUDE (reason), element ->> '$.meta.type' AS item_type, element ->> 'id' AS id,
           element ->> 'name' AS name, element ->> 'code' AS code, element ->> 'pathName' AS path_name,
           try_cast(element ->> 'variantsCount' AS INT) AS variants_count,
           try_cast(element ->> 'stock' AS DOUBLE) AS stock,
           string_split(element ->> '$.product.meta.href', '/')[-1] AS link_id
    FROM checked_elements WHERE reason IS NULL
),

-- The saved baseline.
checked_baseline AS (
    SELECT line_id, status,
           if(status = 'valid', nullif(replace(f.quoted, '""', '"') || f.bare, ''), NULL) AS code,
           if(status = 'valid', try_cast(trim(f.amount, '"') AS DOUBLE), NULL) AS stock
    FROM (
        SELECT *,
               CASE WHEN line = 'Код товара,Остаток' THEN 'header'
                    WHEN f.comma = ',' AND regexp_full_match(f.amount, '(-?\d+(\.\d+)?)?|"(-?\d+(\.\d+)?)?"')
                        THEN 'valid'
                    ELSE 'malformed' END AS status
        FROM (SELECT *, regexp_extract(line, '(?s)^(?:"((?:[^"]|"")*)"|([^",]*))(,)(.*)$',
                                       ['quoted', 'bare', 'comma', 'amount']) AS f
              FROM baseline_lines)
    )
),

-- Raw entity documents that are whole JSON objects, and their top-level keys.
parsed_docs AS MATERIALIZED (SELECT DISTINCT *, try_cast(doc AS JSON) AS j FROM entity_docs),
whole_docs AS MATERIALIZED (SELECT * FROM parsed_docs WHERE json_type(j) = 'OBJECT'),
latest_docs AS (
    SELECT entity_type, j ->> 'id' AS id, j, (j -> 'applicable')::VARCHAR = 'true' AS confirmed,
           if(json_type(j, '$.sum') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(j ->> 'sum' AS DOUBLE), NULL) AS amount
    FROM whole_docs WHERE json_type(j, '$.id') = 'VARCHAR'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entity_type, id
        ORDER BY if(json_type(j, '$.updated') = 'VARCHAR', j ->> 'updated', NULL) DESC NULLS LAST, doc_id DESC)
),
doc_entries AS (
    SELECT entity_type, doc_id, fetched_at, e.key AS field, e.type AS kind, e.value
    FROM whole_docs, json_each(j) e
)
