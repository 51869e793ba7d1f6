WITH history AS $item_history,
amounts(layer, table_name, row_count, amount) AS (
    SELECT 'raw', 'item_logs', count(*), 0::DECIMAL(38, 4) FROM item_logs
    UNION ALL SELECT 'raw', 'promos', count(*), sum(discount_in_percentage)::BIGINT FROM promos
    UNION ALL SELECT 'raw', 'purchase_logs', count(*), sum(total_basket_value)::DECIMAL(38, 4)
              FROM purchase_logs
    UNION ALL SELECT 'staging', 'staged_item_logs', count(*), sum(product_base_price) FROM history
    UNION ALL SELECT 'staging', 'staged_promotions', count(*), sum(discount_in_percentage)::BIGINT
              FROM $staged_promotions
    UNION ALL SELECT 'staging', 'staged_orders', count(*), sum(total_basket_value)::DECIMAL(38, 4)
              FROM $staged_orders
    UNION ALL SELECT 'core', 'item_history', count(*), sum(product_base_price) FROM history
    UNION ALL SELECT 'core', 'current_items', count(*), sum(product_base_price) FROM $current_items
    UNION ALL SELECT 'core', 'promotion_dim', count(*), sum(discount_in_percentage)::BIGINT
              FROM $promotion_dim
    UNION ALL SELECT 'core', 'calendar_dim', count(*), sum(day_of_week)::BIGINT FROM $calendar_dim
    UNION ALL SELECT 'core', 'order_fact', count(*), sum(total_basket_value)::DECIMAL(38, 4)
              FROM $order_fact
    UNION ALL SELECT 'core', 'order_item_fact', count(*), sum(item_count)::BIGINT
              FROM $order_item_fact
    UNION ALL SELECT 'core', 'customer_dim', count(*), sum(total_spent)::DECIMAL(38, 4)
              FROM $customer_dim
)
SELECT layer, table_name, row_count, coalesce(amount, 0)::DECIMAL(38, 4) AS control_total
FROM amounts
