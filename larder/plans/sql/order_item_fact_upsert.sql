WITH delivered AS (FROM purchase_logs),
logged AS (FROM item_logs),
offered AS (
    SELECT *, order_timestamp AS marked_time FROM (
        (WITH purchase_logs AS (FROM delivered WHERE arrived_at < '2024-01-01'),
              item_logs AS (FROM logged WHERE arrived_at < '2024-01-01')
         SELECT *, 1 AS run_no FROM $order_item_fact)
        UNION ALL
        (WITH purchase_logs AS (FROM delivered WHERE arrived_at < '2024-07-01'),
              item_logs AS (FROM logged WHERE arrived_at < '2024-07-01')
         SELECT *, 2 FROM $order_item_fact)
        UNION ALL
        SELECT *, 3 FROM $order_item_fact)
)
FROM $rows_above_marks
QUALIFY run_no = max(run_no) OVER (PARTITION BY order_item_id)
