WITH logged AS (FROM item_logs),
after_first AS (
    WITH item_logs AS (FROM logged WHERE arrived_at < '2024-01-01') FROM $item_history
), after_second AS (
    WITH item_logs AS (FROM logged WHERE arrived_at < '2024-07-01') FROM $item_history
), after_third AS $item_history
SELECT after_third.*,
       CASE WHEN after_third IS DISTINCT FROM after_second THEN 3
            WHEN after_second IS DISTINCT FROM after_first THEN 2
            ELSE 1 END AS run_no
FROM after_third
LEFT JOIN after_second ON after_second.log_item_id = after_third.log_item_id
LEFT JOIN after_first ON after_first.log_item_id = after_third.log_item_id
