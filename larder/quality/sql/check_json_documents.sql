WITH texts AS (
    SELECT 'item_logs.payload' AS source, log_item_id AS record_key, payload AS text,
           'OBJECT' AS kind
    FROM item_logs
    UNION ALL
    SELECT 'purchase_logs.item_basket_description', purchase_key, item_basket_description, 'ARRAY'
    FROM purchase_logs
), judged AS (
    SELECT source, record_key,
           CASE WHEN text IS NULL THEN 'missing'
                WHEN NOT json_valid(text) THEN 'invalid'
                WHEN json_type(text) != kind THEN 'wrong_kind' END AS reason
    FROM texts
)
SELECT source, record_key, reason, count(*) AS row_count
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
