WITH fact AS $order_fact,
lines AS $order_item_fact,
catalogue AS $current_items,
promotions AS $promotion_dim,
links(relation, value, has_parent) AS (
    SELECT 'order_customer', customer_id, customer_id IN (SELECT customer_id FROM $customer_dim)
    FROM fact
    UNION ALL SELECT 'order_calendar', order_date::VARCHAR,
                     order_date IN (SELECT calendar_date FROM $calendar_dim) FROM fact
    UNION ALL SELECT 'line_order', order_id, order_id IN (SELECT order_id FROM fact) FROM lines
    UNION ALL SELECT 'line_current_item', item_id,
                     item_id IN (SELECT item_key FROM catalogue) FROM lines
    UNION ALL SELECT 'line_item_history', item_id,
                     item_id IN (SELECT item_key FROM $item_history) FROM lines
    UNION ALL SELECT 'line_promotion', promo_id,
                     promo_id IN (SELECT promo_id FROM promotions) FROM lines
    UNION ALL SELECT 'promotion_item', item_key,
                     item_key IN (SELECT item_key FROM catalogue) FROM promotions
)
SELECT relation,
       count(value) AS checked_rows,
       count(value) FILTER (NOT has_parent) AS orphan_rows,
       count(DISTINCT value) FILTER (NOT has_parent) AS orphan_keys
FROM unnest(['order_customer', 'order_calendar', 'line_order', 'line_current_item',
             'line_item_history', 'line_promotion', 'promotion_item']) AS relations(relation)
LEFT JOIN links USING (relation)
GROUP BY relation
