WITH inspected AS (
    SELECT arrived_at, order_time,
           order_time IS NULL AS lacks_time,
           customer_key IS NULL AS lacks_customer,
           json_type(CASE WHEN json_valid(item_basket_description) THEN item_basket_description END)
               IS DISTINCT FROM 'ARRAY' AS lacks_basket,
           service_fee < 0 OR courier_base_fee < 0 OR total_basket_value < 0 AS is_negative,
           delivery_distance_line_meters NOT BETWEEN 0 AND 250000 AS is_out_of_reach
    FROM $timed_purchases
)
SELECT arrived_at::DATE AS arrival_date,
       count(*) AS row_count,
       count(*) FILTER (lacks_time) AS no_time,
       count(*) FILTER (lacks_customer) AS no_customer,
       count(*) FILTER (lacks_basket) AS bad_basket,
       count(*) FILTER (is_negative) AS bad_amount,
       count(*) FILTER (is_out_of_reach) AS bad_distance,
       count(*) FILTER (lacks_time OR lacks_customer OR lacks_basket OR is_negative
                        OR is_out_of_reach) AS bad_rows,
       count(*) FILTER (arrived_at > order_time + INTERVAL 24 HOURS) AS late_rows
FROM inspected
GROUP BY ALL
