SELECT calendar_date AS snapshot_date, item_key, log_item_id, product_name, item_category,
       product_base_price
FROM $calendar_dim
JOIN $item_history
  ON record_valid_from <= calendar_date AND calendar_date < coalesce(record_valid_to, 'infinity')
WHERE day = 1
