-- The row that stands for each order.
SELECT purchase_key AS order_id, customer_key AS customer_id,
       order_time::DATE AS order_date, order_time AS order_timestamp,
       delivery_distance_line_meters, service_fee, courier_base_fee, total_basket_value,
       item_basket_description AS basket, arrived_at
FROM $timed_purchases
QUALIFY row_number() OVER (
    PARTITION BY purchase_key ORDER BY order_time DESC NULLS LAST, arrived_at DESC) = 1
