SELECT * FROM checked_baseline
