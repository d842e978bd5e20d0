SELECT id, row_id, name, code, stock, min(run_ts) OVER w AS first_seen, run_ts AS last_seen,
       count(*) OVER w AS runs_seen, next_run_ts IS NULL AS active
FROM items_by_id JOIN catalog_runs USING (run_ts)
WINDOW w AS (PARTITION BY id)
QUALIFY run_ts = max(run_ts) OVER w
