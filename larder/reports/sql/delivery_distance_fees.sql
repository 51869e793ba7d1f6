SELECT date_trunc('month', order_date)::DATE AS order_month,
       CASE WHEN delivery_distance_line_meters >= 10000 THEN 10
            WHEN delivery_distance_line_meters >= 0 THEN delivery_distance_line_meters // 1000
            ELSE -1 END AS distance_km,
       count(*) AS orders,
       coalesce(sum(total_basket_value), 0) AS basket_value,
       coalesce(sum(service_fee), 0) AS service_fees,
       coalesce(sum(courier_base_fee), 0) AS courier_fees,
       CASE WHEN basket_value > 0
            THEN (service_fees + courier_fees)::DOUBLE / basket_value::DOUBLE END AS fee_ratio
FROM $order_fact
WHERE order_date IS NOT NULL
GROUP BY order_month, distance_km
