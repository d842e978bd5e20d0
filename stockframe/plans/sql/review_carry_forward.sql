WITH answers AS (
    SELECT code, last(sequence_no ORDER BY run_ts, row_id) FILTER (sequence_no IS NOT NULL) AS sequence_no,
           last(in_placement_plan ORDER BY run_ts, row_id) FILTER (in_placement_plan IN ('Да', 'Нет')) AS planned,
           last(photo_on_server ORDER BY run_ts, row_id) FILTER (photo_on_server IN ('Да', 'Нет')) AS photo
    FROM review_rows WHERE code <> '' GROUP BY code
)
SELECT row_id, code, name, sequence_no, coalesce(planned, '-') AS in_placement_plan,
       coalesce(photo, '-') AS photo_on_server
FROM new_report LEFT JOIN answers USING (code)
