WITH delivered AS (FROM purchase_logs),
offered AS (
    SELECT *, time_order_received_utc AS marked_time FROM (
        (WITH purchase_logs AS (FROM delivered WHERE arrived_at < '2024-01-01')
         SELECT *, 1 AS run_no FROM $staged_orders)
        UNION ALL
        (WITH purchase_logs AS (FROM delivered WHERE arrived_at < '2024-07-01')
         SELECT *, 2 FROM $staged_orders)
        UNION ALL
        SELECT *, 3 FROM $staged_orders)
)
FROM $rows_above_marks
