SELECT request_id, label, row_id, coalesce(code, '') AS code, coalesce(name, '') AS name, barcode
FROM requested_items
