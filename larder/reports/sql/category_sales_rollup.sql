SELECT CASE grouping(order_month, item_category, brand_name)
            WHEN 0 THEN 'brand' WHEN 1 THEN 'category' WHEN 3 THEN 'month' ELSE 'total'
       END AS level,
       order_month, item_category, brand_name,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(item_count), 0)::BIGINT AS units,
       coalesce(sum(gross), 0)::DECIMAL(38, 4) AS gross_value,
       coalesce(sum(gross * discount * 0.01), 0)::DECIMAL(38, 6) AS discount_value
FROM (
    SELECT *, date_trunc('month', order_date)::DATE AS order_month,
           item_count * product_price::DECIMAL(38, 4) AS gross
    FROM $order_item_fact
    WHERE order_date IS NOT NULL
)
GROUP BY ROLLUP (order_month, item_category, brand_name)
