SELECT calendar_date,
       count(DISTINCT customer_id) FILTER (calendar_date - order_date < 7) AS active_7d,
       count(DISTINCT customer_id) FILTER (calendar_date - order_date < 28) AS active_28d,
       count(DISTINCT customer_id) - active_28d AS lapsed
FROM $calendar_dim
LEFT JOIN $order_fact ON order_date BETWEEN calendar_date - 28 AND calendar_date
GROUP BY calendar_date
