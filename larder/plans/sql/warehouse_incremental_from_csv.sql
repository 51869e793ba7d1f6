WITH promos AS $load_promo_csv,
logs AS $load_item_log_csv,
purchases AS $load_purchase_log_csv,
deliveries AS (
    WITH purchase_logs AS (
        SELECT 'purchases' AS feed, file_name, line_no, time_order_received_utc FROM purchases
        UNION ALL SELECT 'logs', file_name, line_no, time_log_created_utc FROM logs)
    SELECT feed, file_name,
           CASE WHEN arg_max(order_time, line_no) >= '2024-07-01' THEN 3
                WHEN arg_max(order_time, line_no) >= '2024-01-01' THEN 2 ELSE 1 END AS run_no
    FROM $timed_purchases
    GROUP BY feed, file_name
), log_records AS (
    FROM logs JOIN deliveries USING (file_name) WHERE feed = 'logs'
), purchase_records AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS arrived_at
    FROM purchases JOIN deliveries USING (file_name) WHERE feed = 'purchases'
), formed AS MATERIALIZED (
    (WITH this_run AS (SELECT 1) FROM $rows_of_csv_run)
    UNION ALL (WITH this_run AS (SELECT 2) FROM $rows_of_csv_run)
    UNION ALL (WITH this_run AS (SELECT 3) FROM $rows_of_csv_run)
), marks AS (
    -- The latest time on offer is always written, so a run's mark is the latest offered before it.
    SELECT table_name, run_no,
           max(max(marked_time)) OVER (PARTITION BY table_name ORDER BY run_no
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM formed
    GROUP BY table_name, run_no
), stored AS (
    SELECT written.* REPLACE (after::INTEGER AS run_no)
    FROM formed AS written
    JOIN marks USING (table_name, run_no)
    JOIN range(1, 4) AS runs(after) ON written.run_no <= after
    WHERE layer IS NULL AND (mark IS NULL OR marked_time > mark)
      AND NOT EXISTS (FROM marks AS anew
                      WHERE anew.table_name = written.table_name AND anew.mark IS NULL
                        AND anew.run_no > written.run_no AND anew.run_no <= after)
    QUALIFY row_key IS NULL
         OR written.run_no = max(written.run_no) OVER (PARTITION BY after, table_name, row_key)
), loaded AS (
    SELECT run_no, table_name, count(*) AS loaded_rows, sum(amount) AS loaded_total,
           max(marked_time) AS high_water_mark
    FROM stored GROUP BY ALL
    UNION ALL
    SELECT run_no, 'customer_dim', count(DISTINCT customer_id),
           sum(amount) FILTER (customer_id IS NOT NULL), NULL
    FROM stored WHERE table_name = 'order_fact' GROUP BY run_no
)
SELECT run_no, layer, table_name, coalesce(loaded_rows, row_count) AS row_count,
       if(loaded_rows IS NULL, control_total, coalesce(loaded_total, 0)) AS control_total,
       high_water_mark
FROM formed LEFT JOIN loaded USING (run_no, table_name)
WHERE layer IS NOT NULL
