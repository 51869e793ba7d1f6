FROM (
    SELECT 'item_history' AS table_name,
           unnest([CASE WHEN item_key IS NULL THEN 'item_key' END,
                   CASE WHEN record_valid_from IS NULL THEN 'record_valid_from' END])
               AS column_name,
           log_item_id AS row_key
    FROM $item_history
    UNION ALL
    SELECT 'order_fact',
           unnest([CASE WHEN customer_id IS NULL THEN 'customer_id' END,
                   CASE WHEN order_date IS NULL THEN 'order_date' END,
                   CASE WHEN order_timestamp IS NULL THEN 'order_timestamp' END]),
           order_id
    FROM $order_fact
    UNION ALL
    SELECT 'order_item_fact',
           unnest([CASE WHEN customer_id IS NULL THEN 'customer_id' END,
                   CASE WHEN order_id IS NULL THEN 'order_id' END,
                   CASE WHEN item_id IS NULL THEN 'item_id' END,
                   CASE WHEN order_date IS NULL THEN 'order_date' END,
                   CASE WHEN order_timestamp IS NULL THEN 'order_timestamp' END]),
           order_item_id
    FROM $order_item_fact
)
WHERE column_name IS NOT NULL
