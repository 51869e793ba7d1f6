WITH priced AS (
    SELECT promotion.*,
           min(product_base_price) FILTER (record_valid_from < promo_start_date) AS prior_price,
           min(product_base_price) FILTER (coalesce(record_valid_to, 'infinity') > promo_start_date)
               AS start_price
    FROM $promotion_dim AS promotion
    LEFT JOIN $item_history AS version
           ON version.item_key = promotion.item_key
          AND record_valid_from <= promo_start_date
          AND coalesce(record_valid_to, 'infinity') > promo_start_date - 30
    GROUP BY ALL
)
SELECT *, start_price > prior_price AS price_raised,
       (start_price * (100 - discount_in_percentage::BIGINT) * 0.01)::DECIMAL(38, 6) AS promo_price,
       (prior_price - promo_price)::DECIMAL(38, 6) AS real_saving
FROM priced
