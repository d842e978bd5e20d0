SELECT *, MAP {'yes': 'C6E0B4', 'no': 'F4B084'}[state] AS colour
FROM (
    SELECT *, CASE WHEN answer = 'Да' THEN 'yes' WHEN answer = 'Нет' THEN 'no'
                   WHEN answer IS NULL OR answer IN ('', '-') THEN 'unset' ELSE 'invalid' END AS state
    FROM (SELECT row_id, run_ts, code, unnest(['in_placement_plan', 'photo_on_server']) AS field,
                 unnest([in_placement_plan, photo_on_server]) AS answer
          FROM review_rows)
)
