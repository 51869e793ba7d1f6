-- However the rows came in, each phase ends with the tables of a full build from those rows.
WITH all_purchases AS (FROM purchase_logs),
all_logs AS (FROM item_logs)
FROM (
    (WITH purchase_logs AS (FROM all_purchases WHERE arrived_at < '2024-01-01'),
          item_logs AS (FROM all_logs WHERE arrived_at < '2024-01-01')
     SELECT 'build' AS phase, * FROM $paid_control_totals)
    UNION ALL
    (WITH purchase_logs AS (FROM all_purchases WHERE arrived_at < '2024-07-01'),
          item_logs AS (FROM all_logs WHERE arrived_at < '2024-07-01')
     SELECT 'merge', * FROM $paid_control_totals)
    UNION ALL
    SELECT 'stream', * FROM $paid_control_totals
)
