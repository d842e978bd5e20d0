SELECT * EXCLUDE (age) FROM in_stock_reports WHERE age = 1
