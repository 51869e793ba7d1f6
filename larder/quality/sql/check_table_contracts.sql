(WITH profiled AS $item_history SELECT 'item_history' AS table_name, * FROM $column_profile)
UNION ALL (WITH profiled AS $current_items SELECT 'current_items', * FROM $column_profile)
UNION ALL (WITH profiled AS $promotion_dim SELECT 'promotion_dim', * FROM $column_profile)
UNION ALL (WITH profiled AS $calendar_dim SELECT 'calendar_dim', * FROM $column_profile)
UNION ALL (WITH profiled AS $order_fact SELECT 'order_fact', * FROM $column_profile)
UNION ALL (WITH profiled AS $order_item_fact SELECT 'order_item_fact', * FROM $column_profile)
UNION ALL (WITH profiled AS $customer_dim SELECT 'customer_dim', * FROM $column_profile)
