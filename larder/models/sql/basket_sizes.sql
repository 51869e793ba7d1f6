WITH baskets AS (
    SELECT order_id,
           CASE WHEN basket IS NULL THEN 'missing'
                WHEN json_type(CASE WHEN json_valid(basket) THEN basket END) = 'ARRAY' THEN 'ok'
                ELSE 'invalid' END AS status
    FROM $winning_purchases
)
SELECT order_id, status,
       CASE status WHEN 'ok' THEN count(position) END AS entries,
       CASE status WHEN 'ok' THEN count(DISTINCT item_key) END AS distinct_items,
       CASE status WHEN 'ok' THEN coalesce(sum(item_count), 0)::BIGINT END AS units
FROM baskets LEFT JOIN $basket_lines USING (order_id)
GROUP BY order_id, status
