SELECT row_id, code, name, stock, if(age = 1, 'New', 'Disappeared') AS change
FROM stock_lines WHERE age <= 2 AND EXISTS (FROM stock_lines WHERE age = 2)
WINDOW w AS (PARTITION BY code)
QUALIFY min(age) OVER w = max(age) OVER w AND row_id = max(row_id) OVER w
