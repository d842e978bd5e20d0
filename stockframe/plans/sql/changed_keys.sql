SELECT DISTINCT code FROM latest_diff WHERE change = 'Stock Changed'
