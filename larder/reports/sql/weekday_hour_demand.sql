WITH dates AS $calendar_dim,
used AS (
    SELECT *, hour(order_timestamp) AS hour_of_day
    FROM $order_fact JOIN dates ON calendar_date = order_date
), weekdays AS (
    SELECT day_of_week,
           count(*) FILTER (calendar_date BETWEEN (SELECT min(order_date) FROM used)
                                              AND (SELECT max(order_date) FROM used)) AS days
    FROM dates
    GROUP BY day_of_week
)
SELECT day_of_week, hour_of_day::INTEGER AS hour_of_day,
       count(order_id) AS orders,
       count(order_id) / nullif(any_value(days), 0) AS orders_per_day,
       median(total_basket_value::DECIMAL(18, 6))::DECIMAL(11, 3) AS median_value
FROM (SELECT *, unnest(range(24)) AS hour_of_day FROM weekdays)
LEFT JOIN used USING (day_of_week, hour_of_day)
GROUP BY ALL
