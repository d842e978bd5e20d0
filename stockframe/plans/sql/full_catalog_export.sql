SELECT * EXCLUDE (run_ts, age, reported), NULL::INT AS sequence_no,
       '-' AS in_placement_plan, '-' AS photo_on_server
FROM catalog_rows WHERE age = 1
