WITH delivered AS (FROM purchase_logs),
offered AS (
    (WITH purchase_logs AS (FROM delivered WHERE arrived_at < '2024-01-01')
     SELECT *, 1 AS run_no FROM $order_fact)
    UNION ALL
    (WITH purchase_logs AS (FROM delivered WHERE arrived_at < '2024-07-01')
     SELECT *, 2 FROM $order_fact)
    UNION ALL
    SELECT *, 3 FROM $order_fact
), marks AS (
    SELECT run_no + 1 AS run_no, max(order_timestamp) - INTERVAL 7 DAYS AS mark
    FROM offered
    GROUP BY ALL
)
SELECT offered.*
FROM offered LEFT JOIN marks USING (run_no)
WHERE mark IS NULL OR order_timestamp > mark
QUALIFY run_no = max(run_no) OVER (PARTITION BY order_id)
