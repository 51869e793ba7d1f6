WITH item_logs AS $load_item_log_csv,
promos AS $load_promo_csv,
purchase_logs AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS arrived_at
    FROM $load_purchase_log_csv
), usable_logs AS (
    FROM item_logs
    WHERE log_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_item_id ORDER BY file_name DESC, line_no DESC) = 1
), usable_purchases AS (
    FROM purchase_logs WHERE purchase_key IS NOT NULL
)
FROM $warehouse_build WHERE layer = 'raw'
UNION ALL
(WITH item_logs AS (FROM usable_logs), purchase_logs AS (FROM usable_purchases)
 FROM $warehouse_build WHERE layer != 'raw')
