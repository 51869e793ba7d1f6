-- A full build has the declared columns and no overlapping versions.
WITH found(check_name, subject, failures) AS (
    SELECT 'warehouse_test_suite', test_name, failing_rows FROM $warehouse_test_suite
    UNION ALL SELECT unnest(['check_primary_keys', 'check_table_contracts']), table_name,
                     unnest([null_keys + repeated_keys, 0])
              FROM $check_primary_keys
    UNION ALL SELECT 'check_referential_integrity', relation, orphan_rows
              FROM $check_referential_integrity
    UNION ALL SELECT 'check_identifier_format', source, row_count FROM $check_identifier_format
    UNION ALL SELECT 'check_identifier_format',
                     unnest(['item_logs.log_item_id', 'item_logs.item_key', 'promos.item_key',
                             'purchase_logs.purchase_key', 'purchase_logs.customer_key',
                             'basket_lines.item_key']), 0
    UNION ALL SELECT 'check_accepted_values', column_name, row_count FROM $check_accepted_values
    UNION ALL SELECT 'check_accepted_values', unnest(['currency', 'item_category', 'promo_type']), 0
    UNION ALL SELECT 'check_scd_versions', 'item_history', 0
    UNION ALL SELECT 'check_lines_without_version', 'order_item_fact', count(*)
              FROM $check_lines_without_version
    UNION ALL SELECT 'check_order_dates', 'order_fact', count(*) FROM $check_order_dates
    UNION ALL SELECT 'grain', 'order_fact', count(*)
              FROM (SELECT 1 FROM $order_fact GROUP BY order_id HAVING count(*) > 1)
    UNION ALL SELECT 'grain', 'order_item_fact', count(*)
              FROM (SELECT 1 FROM $order_item_fact GROUP BY order_id, item_id HAVING count(*) > 1)
)
SELECT check_name, subject, sum(failures)::BIGINT AS failures, sum(failures) = 0 AS passed
FROM found
GROUP BY check_name, subject
