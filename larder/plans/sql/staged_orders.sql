SELECT order_time AS time_order_received_utc, purchase_key, customer_key,
       delivery_distance_line_meters, service_fee, courier_base_fee, total_basket_value,
       item_basket_description AS basket_items
FROM $timed_purchases
