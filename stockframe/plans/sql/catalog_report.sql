SELECT * FROM new_report
