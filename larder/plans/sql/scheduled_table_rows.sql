-- Every row of the five tables that load above a mark, as a full build from the input forms it.
SELECT unnest(['staged_item_logs', 'item_history']) AS table_name, log_item_id AS row_key,
       record_valid_from AS marked_time, product_base_price::DECIMAL(38, 4) AS amount,
       NULL::VARCHAR AS customer_id
FROM $item_history
UNION ALL SELECT 'staged_orders', NULL, time_order_received_utc, total_basket_value, NULL
          FROM $staged_orders
UNION ALL SELECT 'order_fact', order_id, order_timestamp, total_basket_value, customer_id
          FROM $order_fact
UNION ALL SELECT 'order_item_fact', order_item_id, order_timestamp, item_count, NULL
          FROM $order_item_fact
