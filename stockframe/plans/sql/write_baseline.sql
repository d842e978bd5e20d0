SELECT nullif(code, '') AS code, stock FROM new_report
