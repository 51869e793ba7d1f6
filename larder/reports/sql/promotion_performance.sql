WITH campaigns AS (
    SELECT item_key, promo_start_date, promo_end_date, max(discount_in_percentage) AS discount
    FROM promos
    WHERE item_key IS NOT NULL AND promo_start_date <= promo_end_date
    GROUP BY ALL
), sales AS (
    SELECT item_key, order_timestamp::DATE AS sold_on, item_count
    FROM $basket_lines
    WHERE item_count > 0
)
SELECT item_key, promo_start_date, promo_end_date, discount,
       (promo_end_date - promo_start_date + 1)::INTEGER AS promo_days,
       coalesce(sum(item_count) FILTER (sold_on BETWEEN promo_start_date AND promo_end_date),
                0)::BIGINT AS promo_units,
       coalesce(sum(item_count) FILTER (promo_start_date - sold_on BETWEEN 1 AND 28),
                0)::BIGINT AS base_units,
       (promo_units / promo_days) / (nullif(base_units, 0) / 28) AS uplift
FROM campaigns LEFT JOIN sales USING (item_key)
GROUP BY item_key, promo_start_date, promo_end_date, discount
