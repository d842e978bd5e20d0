SELECT row_id, id, name, code, stock FROM latest_diff WHERE change = 'Stock Changed'
