WITH running AS (
    SELECT DISTINCT * FROM promos WHERE item_key IS NOT NULL AND promo_start_date <= promo_end_date
), openings AS (
    SELECT DISTINCT item_key, promo_start_date AS period_start
    FROM running AS promotion
    WHERE NOT EXISTS (
        FROM running AS other
        WHERE other.item_key = promotion.item_key
          AND promotion.promo_start_date - 1
              BETWEEN other.promo_start_date AND other.promo_end_date)
)
SELECT running.item_key, period_start,
       max(promo_end_date) AS period_end,
       (period_end - period_start + 1)::INTEGER AS days,
       count(*) AS promotions,
       max(discount_in_percentage) AS max_discount
FROM running
ASOF JOIN openings ON openings.item_key = running.item_key AND period_start <= promo_start_date
GROUP BY running.item_key, period_start
