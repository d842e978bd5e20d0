SELECT href, name, root_href, depth, path, row_number() OVER (ORDER BY sort_key) AS position
FROM rooted JOIN nodes USING (href)
