WITH entries AS (
    SELECT DISTINCT id, entry.key AS kind, entry.value AS barcode
    FROM (SELECT id, unnest(map_entries(b)) AS entry FROM (SELECT id, unnest(barcodes) AS b FROM newest_items))
)
SELECT kind, barcode, id, count(*) OVER (PARTITION BY kind, barcode) AS holders,
       CASE WHEN kind <> 'ean13' THEN 'unchecked'
            WHEN NOT regexp_full_match(barcode, '[0-9]{13}') THEN 'bad_format'
            WHEN list_sum([(ascii(barcode[i]) - 48) * (3 - 2 * (i % 2)) FOR i IN range(1, 14)]) % 10 = 0 THEN 'ok'
            ELSE 'bad_check_digit' END AS status
FROM entries WHERE barcode IS NOT NULL
