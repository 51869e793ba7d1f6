-- The control totals of a full build, and what was paid for its lines.
SELECT *, if(table_name = 'order_item_fact', (
    SELECT coalesce(sum(item_count * (100 - discount::BIGINT) * 0.01 * product_price), 0)
    FROM $order_item_fact), NULL)::DECIMAL(38, 6) AS paid_value
FROM $warehouse_build
