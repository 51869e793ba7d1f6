WITH logs AS (
    SELECT log_item_id,
           row_number() OVER (PARTITION BY item_key ORDER BY log_time, log_item_id) AS log_no
    FROM $log_documents
    WHERE log_time IS NOT NULL
)
SELECT log_item_id, item_key, record_valid_from, log_no,
       row_number() OVER timeline AS version_no,
       product_base_price,
       lag(product_base_price) OVER timeline AS previous_price,
       product_base_price - lag(product_base_price) OVER timeline AS price_change
FROM $item_history JOIN logs USING (log_item_id)
WINDOW timeline AS (PARTITION BY item_key ORDER BY record_valid_from)
