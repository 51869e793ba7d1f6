WITH logged AS (FROM item_logs),
offered AS (
    SELECT *, record_valid_from AS marked_time FROM (
        (WITH item_logs AS (FROM logged WHERE arrived_at < '2024-01-01')
         SELECT *, 1 AS run_no FROM $item_history)
        UNION ALL
        (WITH item_logs AS (FROM logged WHERE arrived_at < '2024-07-01')
         SELECT *, 2 FROM $item_history)
        UNION ALL
        SELECT *, 3 FROM $item_history)
)
FROM $rows_above_marks
