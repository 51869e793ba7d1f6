SELECT order_id, position, log_item_id, item_key, order_timestamp, product_name, product_base_price
FROM $basket_lines JOIN $item_history USING (item_key)
WHERE record_valid_from <= order_timestamp
  AND order_timestamp <= coalesce(record_valid_to, 'infinity')
