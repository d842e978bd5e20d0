SELECT row_id, id, name, code, stock, change,
       MAP {'New': 'C6EFCE', 'Disappeared': 'FFC7CE', 'Stock Changed': 'FFEB9C'}[change] AS highlight
FROM latest_diff
