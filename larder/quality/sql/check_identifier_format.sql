SELECT source, identifier, count(*) AS row_count
FROM (
    SELECT 'item_logs.log_item_id' AS source, log_item_id AS identifier FROM item_logs
    UNION ALL SELECT 'item_logs.item_key', item_key FROM item_logs
    UNION ALL SELECT 'promos.item_key', item_key FROM promos
    UNION ALL SELECT 'purchase_logs.purchase_key', purchase_key FROM purchase_logs
    UNION ALL SELECT 'purchase_logs.customer_key', customer_key FROM purchase_logs
    UNION ALL SELECT 'basket_lines.item_key', item_key FROM $basket_lines
)
WHERE NOT regexp_full_match(identifier, '[0-9a-f]{32}')
GROUP BY ALL
