SELECT strftime(run_ts, 'Export_%Y%m%d_%H%M%S') AS sheet, * EXCLUDE (ean13) FROM all_diffs
