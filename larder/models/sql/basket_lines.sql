WITH baskets AS (
    SELECT *, json_extract(CASE WHEN json_valid(basket) THEN basket END, '$[*]') AS entries
    FROM $winning_purchases
), entries AS (
    SELECT order_id, customer_id, order_timestamp,
           unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM baskets
)
SELECT order_id, position::INTEGER AS position, customer_id, order_timestamp,
       CASE WHEN json_type(entry, '$.item_key') = 'VARCHAR'
            THEN entry ->> '$.item_key' END AS item_key,
       CASE WHEN json_type(entry, '$.item_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR regexp_full_match(entry ->> '$.item_count', '-?\d+(\.\d+)?')
            THEN try_cast(try_cast(entry ->> '$.item_count' AS DECIMAL(18, 0)) AS INTEGER)
       END AS item_count
FROM entries
