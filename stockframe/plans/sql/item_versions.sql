WITH stretches AS (
    SELECT id, name, code, path_name, archived, run_ts, next_run_ts,
           run_no - row_number() OVER (PARTITION BY id, name, code, path_name, archived ORDER BY run_no) AS stretch
    FROM items_by_id JOIN catalog_runs USING (run_ts)
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY min(run_ts))::INT AS version_no, name, code, path_name,
       archived, min(run_ts) AS valid_from, last(next_run_ts ORDER BY run_ts) AS valid_to
FROM stretches GROUP BY id, name, code, path_name, archived, stretch
