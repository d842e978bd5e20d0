SELECT * EXCLUDE (run_ts, ean13) FROM latest_diff WHERE change <> 'Disappeared'
