SELECT request_id, row_id, id, folder_href FROM requested_items
