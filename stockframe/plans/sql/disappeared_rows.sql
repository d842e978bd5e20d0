SELECT row_id, code, stock FROM latest_diff WHERE change = 'Disappeared'
