SELECT * FROM nodes WHERE parent_href IS NULL
