WITH sold AS (
    SELECT date_trunc('month', order_timestamp)::DATE AS order_month, item_key,
           sum(item_count)::BIGINT AS units, count(DISTINCT order_id) AS orders
    FROM $basket_lines
    WHERE item_key IS NOT NULL AND order_timestamp IS NOT NULL AND item_count > 0
    GROUP BY ALL
)
SELECT order_month,
       row_number() OVER (PARTITION BY order_month ORDER BY units DESC, orders DESC, item_key)
           ::INTEGER AS item_rank,
       item_key, product_name, units, orders
FROM sold LEFT JOIN $current_items USING (item_key)
QUALIFY item_rank <= 10
