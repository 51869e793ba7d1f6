-- The row count and mark of each scheduled table, once the runs have seen the whole input.
WITH stored_orders AS $order_fact_upsert
SELECT 'staged_orders' AS table_name, count(*) AS row_count,
       max(time_order_received_utc) AS high_water_mark
FROM $staged_orders_append
UNION ALL SELECT 'order_fact', count(*), max(order_timestamp) FROM stored_orders
UNION ALL SELECT 'order_item_fact', count(*), max(order_timestamp) FROM $order_item_fact_upsert
UNION ALL SELECT 'item_history', count(*), max(record_valid_from) FROM $item_history_incremental
UNION ALL SELECT 'customer_dim', count(DISTINCT customer_id), NULL FROM stored_orders
UNION ALL SELECT 'current_items', count(*), NULL FROM $current_items
UNION ALL SELECT 'promotion_dim', count(*), NULL FROM $promotion_dim
UNION ALL SELECT 'calendar_dim', count(*), NULL FROM $calendar_dim
