WITH asked AS (SELECT run_ts, scan_id, count(DISTINCT page_offset) AS pages_asked FROM page_fetches GROUP BY ALL),
accepted AS (
    SELECT run_ts, scan_id, count(*) AS pages, arg_min(size, page_offset) AS declared_size,
           count(DISTINCT size) AS sizes
    FROM (SELECT *, if(json_type(body, '$.meta.size') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       AND try_cast(body ->> '$.meta.size' AS DOUBLE) % 1 = 0,
                       try_cast(body ->> '$.meta.size' AS BIGINT), NULL) AS size
          FROM accepted_fetches)
    GROUP BY ALL
),
received AS (
    SELECT run_ts, scan_id, count(*) AS element_count,
           count(DISTINCT element ->> '$.id') FILTER (json_type(element, '$.id') = 'VARCHAR') AS ids
    FROM elements GROUP BY ALL
)
SELECT run_ts, scan_id, pages_asked, coalesce(pages, 0) AS pages_accepted, declared_size,
       coalesce(sizes > 1, false) AS size_changed, coalesce(element_count, 0) AS rows_received,
       coalesce(ids, 0) AS distinct_ids,
       coalesce(pages = pages_asked AND sizes = 1 AND coalesce(ids, 0) = declared_size, false) AS complete
FROM asked LEFT JOIN accepted USING (run_ts, scan_id) LEFT JOIN received USING (run_ts, scan_id)
