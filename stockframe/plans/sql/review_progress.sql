SELECT run_ts, coalesce(path, '') AS path, count(*) AS row_count,
       count(*) FILTER (in_placement_plan = 'Да') AS plan_yes, count(*) FILTER (in_placement_plan = 'Нет') AS plan_no,
       count(*) FILTER (photo_on_server = 'Да') AS photo_yes, count(*) FILTER (photo_on_server = 'Нет') AS photo_no,
       count(*) - count(*) FILTER (in_placement_plan IN ('Да', 'Нет') AND photo_on_server IN ('Да', 'Нет')) AS open_rows,
       count(*) FILTER (in_placement_plan = 'Да' AND photo_on_server IS DISTINCT FROM 'Да') AS planned_without_photo
FROM review_rows GROUP BY 1, 2
