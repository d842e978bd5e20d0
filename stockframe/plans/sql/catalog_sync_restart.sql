SELECT if(next_run_ts IS NULL, 'current', 'previous') AS slot, run_ts, row_id, id, code, name, stock, change
FROM all_diffs JOIN catalog_runs USING (run_ts)
WHERE change <> 'Disappeared' AND run_no >= (SELECT max(run_no) - 1 FROM catalog_runs)
