SELECT run_ts, scan_id, page_offset, page_index, fetch_id, reason,
       if(json_type(element, '$.id') = 'VARCHAR', element ->> '$.id', NULL) AS id, element::VARCHAR AS raw
FROM checked_elements WHERE reason IS NOT NULL
