SELECT date_trunc('hour', order_time) AS hour_start,
       count(*) AS events,
       coalesce(sum(total_basket_value), 0) AS basket_value
FROM (SELECT DISTINCT purchase_key, order_time, total_basket_value FROM $timed_purchases)
WHERE order_time IS NOT NULL
GROUP BY ALL
