SELECT strftime(run_ts, 'products_%Y-%m-%d_%H-%M-%S') AS label, row_id, leaf AS path, name, category, code,
       NULL::INT AS sequence_no, '-' AS in_placement_plan, '-' AS photo_on_server, stock_days, stock,
       COLUMNS('^price_')
FROM enriched_stock WHERE age = 1
