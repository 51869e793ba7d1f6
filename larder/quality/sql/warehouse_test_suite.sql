WITH nulls AS (SELECT table_name, column_name, count(*) AS found FROM $check_not_null GROUP BY ALL),
required(table_name, column_name) AS (
    SELECT 'item_history', unnest(['item_key', 'record_valid_from'])
    UNION ALL SELECT 'order_fact', unnest(['customer_id', 'order_date', 'order_timestamp'])
    UNION ALL SELECT 'order_item_fact',
                     unnest(['customer_id', 'order_id', 'item_id', 'order_date', 'order_timestamp'])
), tests(test_name, table_name, failing_rows) AS (
    SELECT 'check_customers', 'customer_dim', count(DISTINCT customer_id) FROM $check_customers
    UNION ALL SELECT 'check_current_items', 'current_items', count(DISTINCT item_key)
              FROM $check_current_items
    UNION ALL SELECT 'check_item_history', 'item_history', count(DISTINCT log_item_id)
              FROM $check_item_history
    UNION ALL SELECT 'check_promotions', 'promotion_dim', count(*)
              FROM $promotion_faults WHERE len(rules) > 0
    UNION ALL SELECT 'check_orders', 'order_fact', count(DISTINCT order_id) FROM $check_orders
    UNION ALL SELECT 'check_order_items', 'order_item_fact', count(DISTINCT order_item_id)
              FROM $check_order_items
    UNION ALL SELECT concat_ws('_', 'not_null', table_name, column_name), table_name,
                     coalesce(found, 0)
              FROM required LEFT JOIN nulls USING (table_name, column_name)
)
SELECT test_name, row_count AS tested_rows, failing_rows, failing_rows = 0 AS passed
FROM tests JOIN $check_primary_keys USING (table_name)
