WITH stored AS $staged_orders_append,
marks AS (
    SELECT next_run AS run_no, max(time_order_received_utc) AS high_water_mark
    FROM stored JOIN (VALUES (2), (3)) AS runs(next_run) ON run_no < next_run
    GROUP BY next_run
), deliveries AS (
    SELECT DISTINCT purchase_key, arrived_at, order_time,
           if(arrived_at < '2024-07-01', 2, 3) AS run_no
    FROM $timed_purchases
    WHERE arrived_at >= '2024-01-01'
)
SELECT purchase_key, arrived_at, run_no, high_water_mark, order_time,
       CASE WHEN order_time IS NULL THEN 'no_time'
            WHEN order_time = high_water_mark THEN 'same_instant'
            ELSE 'late' END AS reason,
       purchase_key NOT IN (SELECT purchase_key FROM stored) AS order_missing
FROM deliveries JOIN marks USING (run_no)
WHERE coalesce(order_time, '-infinity') <= high_water_mark
