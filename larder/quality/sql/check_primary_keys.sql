WITH declared(table_name, key_column) AS (
    VALUES ('customer_dim', 'customer_id'), ('item_history', 'log_item_id'),
           ('current_items', 'item_key'), ('calendar_dim', 'calendar_date'),
           ('promotion_dim', 'promo_id'), ('order_fact', 'order_id'),
           ('order_item_fact', 'order_item_id')
), held(table_name, value) AS (
    SELECT 'customer_dim', customer_id FROM $customer_dim
    UNION ALL SELECT 'item_history', log_item_id FROM $item_history
    UNION ALL SELECT 'current_items', item_key FROM $current_items
    UNION ALL SELECT 'calendar_dim', calendar_date::VARCHAR FROM $calendar_dim
    UNION ALL SELECT 'promotion_dim', promo_id FROM $promotion_dim
    UNION ALL SELECT 'order_fact', order_id FROM $order_fact
    UNION ALL SELECT 'order_item_fact', order_item_id FROM $order_item_fact
), counted AS (
    SELECT table_name, value, count(*) AS holders FROM held GROUP BY ALL
)
SELECT table_name, key_column,
       coalesce(sum(holders), 0)::BIGINT AS row_count,
       coalesce(sum(holders) FILTER (value IS NULL), 0)::BIGINT AS null_keys,
       count(value) AS distinct_keys,
       count(value) FILTER (holders > 1) AS repeated_keys,
       null_keys = 0 AND repeated_keys = 0 AS passed
FROM declared LEFT JOIN counted USING (table_name)
GROUP BY table_name, key_column
