WITH prevailing AS (
    SELECT item_key, log_time, arg_max(product_base_price IS NOT NULL, log_item_id) AS on_sale
    FROM $parsed_item_logs
    WHERE item_key IS NOT NULL AND log_time IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT unpriced.item_key, min(unpriced.log_time) AS off_sale_from,
           priced.log_time AS back_on_sale
    FROM (FROM prevailing WHERE NOT on_sale) AS unpriced
    ASOF LEFT JOIN (FROM prevailing WHERE on_sale) AS priced
                ON priced.item_key = unpriced.item_key AND priced.log_time > unpriced.log_time
    GROUP BY ALL
)
SELECT gaps.item_key, off_sale_from, back_on_sale,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(item_count), 0)::BIGINT AS units
FROM gaps
LEFT JOIN $basket_lines AS entry
       ON entry.item_key = gaps.item_key
      AND off_sale_from <= order_timestamp
      AND order_timestamp < coalesce(back_on_sale, 'infinity')
GROUP BY ALL
