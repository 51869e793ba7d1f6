SELECT order_id, customer_id,
       row_number() OVER history AS order_no,
       (order_date - lag(order_date) OVER history)::INTEGER AS days_since_previous,
       coalesce(sum(total_basket_value) OVER history, 0) AS spend_to_date
FROM $order_fact
WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY order_timestamp, order_id)
