WITH attributes AS (
    SELECT item_key, log_item_id, record_valid_from AS changed_at,
           unnest(['brand_name', 'item_category', 'product_name', 'number_of_units',
                   'weight_in_grams', 'currency', 'product_base_price', 'vat_rate']) AS attribute,
           unnest([brand_name, item_category, product_name, number_of_units::VARCHAR,
                   weight_in_grams::VARCHAR, currency, product_base_price::VARCHAR,
                   vat_rate::VARCHAR]) AS new_value
    FROM $item_history
)
SELECT item_key, log_item_id, changed_at, attribute,
       lag(new_value) OVER timeline AS old_value, new_value
FROM attributes
WINDOW timeline AS (PARTITION BY item_key, attribute ORDER BY changed_at)
QUALIFY row_number() OVER timeline > 1 AND old_value IS DISTINCT FROM new_value
