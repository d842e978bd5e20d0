WITH tries AS (
    SELECT *, row_number() OVER w AS turn,
           CASE WHEN good THEN 'ok' WHEN status = 401 THEN 'unauthorized'
                WHEN status NOT IN (200, 429) THEN 'failed' END AS ending,
           sum(if(status = 429, coalesce(retry_after, 1), 1))
               OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS waited
    FROM judged_fetches
    WINDOW w AS (PARTITION BY run_ts, scan_id, page_offset ORDER BY attempt, fetch_id)
)
SELECT run_ts, scan_id, page_offset, coalesce(ending, 'exhausted') AS outcome, turn::INT AS attempts, fetch_id,
       coalesce(waited, 0)::BIGINT AS wait_seconds,
       if(good, coalesce(json_array_length(try_cast(body AS JSON), '$.rows'), 0), NULL)::INT AS row_count
FROM tries WHERE turn <= 5
QUALIFY row_number() OVER (PARTITION BY run_ts, scan_id, page_offset
                           ORDER BY ending IS NULL, if(ending IS NULL, -turn, turn)) = 1
