SELECT order_id, item_key, order_timestamp,
       CASE WHEN count(log_item_id) = 0 THEN 'no_versions'
            WHEN bool_and(record_valid_from > order_timestamp) THEN 'before_first'
            WHEN bool_and(coalesce(record_valid_to, 'infinity') <= order_timestamp)
                THEN 'after_last'
            ELSE 'gap' END AS reason
FROM $basket_lines LEFT JOIN $item_history USING (item_key)
WHERE item_key IS NOT NULL AND order_timestamp IS NOT NULL
GROUP BY order_id, item_key, order_timestamp
HAVING count(*) FILTER (record_valid_from <= order_timestamp
                        AND order_timestamp < coalesce(record_valid_to, 'infinity')) = 0
