WITH present AS (
    SELECT code, run_ts, run_no, list(id) AS ids FROM finished_reports WHERE code <> '' GROUP BY ALL
)
SELECT code, lag(run_ts) OVER w AS last_seen, run_ts AS returned_at,
       (run_no - lag(run_no) OVER w - 1)::INT AS missed_runs, list_has_any(ids, lag(ids) OVER w) AS same_item
FROM present
WINDOW w AS (PARTITION BY code ORDER BY run_no)
QUALIFY missed_runs > 0
