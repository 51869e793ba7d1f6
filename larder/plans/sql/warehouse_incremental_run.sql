-- A run that sees nothing new changes nothing, so cutting the input off shows an earlier state.
WITH all_purchases AS (FROM purchase_logs),
all_logs AS (FROM item_logs)
FROM (
    (WITH purchase_logs AS (FROM all_purchases WHERE arrived_at < '2024-01-01'),
          item_logs AS (FROM all_logs WHERE arrived_at < '2024-01-01')
     SELECT 1 AS run_no, * FROM $loaded_table_states)
    UNION ALL
    (WITH purchase_logs AS (FROM all_purchases WHERE arrived_at < '2024-07-01'),
          item_logs AS (FROM all_logs WHERE arrived_at < '2024-07-01')
     SELECT 2, * FROM $loaded_table_states)
    UNION ALL
    SELECT 3, * FROM $loaded_table_states
)
