SELECT row_id, id, name, code, stock, change FROM latest_diff
