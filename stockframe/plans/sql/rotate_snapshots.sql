SELECT if(next_run_ts IS NULL, 'current', 'previous') AS slot,
       strftime(run_ts, 'Export_%Y%m%d_%H%M%S') AS sheet, run_ts, row_id, code, name, stock
FROM stock_lines JOIN stock_runs USING (run_ts)
WHERE run_no >= (SELECT max(run_no) - 1 FROM stock_runs)
