WITH priced AS (
    SELECT order_id, count(*) AS line_count,
           CASE WHEN count(paid) = count(*) THEN sum(paid)::DECIMAL(38, 6) END AS computed_value
    FROM (
        SELECT order_id,
               item_count * product_price::DECIMAL(38, 4) * (100 - coalesce(discount, 0)::BIGINT)
                   * 0.01 AS paid
        FROM $order_item_fact
    )
    GROUP BY order_id
)
SELECT order_id, total_basket_value, coalesce(line_count, 0) AS lines, computed_value,
       (total_basket_value - computed_value)::DECIMAL(38, 6) AS difference,
       CASE WHEN abs(difference) <= 0.01 THEN 'match'
            WHEN abs(difference) > 0.01 THEN 'mismatch'
            ELSE 'incomplete' END AS status
FROM $order_fact LEFT JOIN priced USING (order_id)
