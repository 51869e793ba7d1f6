SELECT purchase_key,
       count(*) AS row_count,
       count(DISTINCT arrived_at) AS deliveries,
       count(DISTINCT (time_order_received_utc, customer_key, delivery_distance_line_meters,
                       service_fee, courier_base_fee, total_basket_value,
                       item_basket_description)) AS states,
       min(arrived_at) AS first_arrival,
       max(arrived_at) AS last_arrival,
       CASE WHEN states > 1 THEN 'corrected' WHEN deliveries > 1 THEN 'resent' ELSE 'copied'
       END AS kind
FROM purchase_logs
GROUP BY purchase_key
HAVING row_count > 1
