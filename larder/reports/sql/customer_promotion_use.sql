WITH lines AS $order_item_fact,
usage AS (
    SELECT customer_id, total_orders,
           count(DISTINCT order_id) FILTER (had_promotion) AS promo_orders,
           coalesce(sum(item_count), 0)::BIGINT AS units,
           coalesce(sum(item_count) FILTER (had_promotion), 0)::BIGINT AS promo_units,
           coalesce(sum(item_count * product_price::DECIMAL(38, 4) * discount * 0.01)
                        FILTER (had_promotion), 0)::DECIMAL(38, 6) AS saved_value
    FROM $customer_dim LEFT JOIN lines USING (customer_id)
    GROUP BY ALL
), first_orders AS (
    SELECT DISTINCT ON (customer_id) customer_id,
           order_id IN (SELECT order_id FROM lines WHERE had_promotion) AS first_order_promoted
    FROM $order_fact
    WHERE order_timestamp IS NOT NULL
    ORDER BY customer_id, order_timestamp, order_id
)
FROM usage LEFT JOIN first_orders USING (customer_id)
