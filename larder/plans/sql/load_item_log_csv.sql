SELECT file_name, line_no, fields[1] AS log_item_id, fields[2] AS item_key,
       fields[3] AS time_log_created_utc, fields[4] AS payload
FROM $judged_csv_lines
WHERE source = 'item_log_csv' AND line_no > 1 AND reason IS NULL
