SELECT * EXCLUDE (log_item_id, record_valid_to) FROM $item_history WHERE record_valid_to IS NULL
