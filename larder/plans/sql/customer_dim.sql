SELECT customer_id, min(order_date) AS first_order_date, count(*) AS total_orders,
       total_orders > 1 AS is_repeat_customer, sum(total_basket_value) AS total_spent
FROM $order_fact
WHERE customer_id IS NOT NULL
GROUP BY customer_id
