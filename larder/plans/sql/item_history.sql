WITH prevailing AS (
    FROM $parsed_item_logs
    WHERE item_key IS NOT NULL AND log_time IS NOT NULL
    QUALIFY log_item_id = max(log_item_id) OVER (PARTITION BY item_key, log_time)
), ended AS (
    SELECT log.*, later.log_time AS next_time
    FROM prevailing AS log
    ASOF LEFT JOIN prevailing AS later
                ON later.item_key = log.item_key AND later.log_time > log.log_time
)
SELECT * EXCLUDE (log_time, next_time)
         REPLACE (coalesce(product_base_price_ex_vat, lag(product_base_price_ex_vat) OVER timeline)
                  AS product_base_price_ex_vat),
       log_time AS record_valid_from,
       next_time AS record_valid_to
FROM ended
WHERE product_base_price IS NOT NULL
WINDOW timeline AS (PARTITION BY item_key ORDER BY log_time)
