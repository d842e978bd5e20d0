SELECT * EXCLUDE (first_row), row_number() OVER (ORDER BY first_row, row_id) AS line_no
FROM (SELECT row_id, coalesce(path_name, 'Unknown') AS category, code, name,
             min(row_id) OVER (PARTITION BY category) AS first_row
      FROM items WHERE age = 1)
