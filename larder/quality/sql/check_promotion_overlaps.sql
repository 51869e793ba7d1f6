WITH running AS (
    SELECT DISTINCT * FROM $promotion_dim
    WHERE item_key IS NOT NULL AND promo_start_date <= promo_end_date
)
SELECT promotion.*, count(*) - 1 AS rivals
FROM running AS promotion
JOIN running AS other
  ON other.item_key = promotion.item_key
 AND other.promo_start_date <= promotion.promo_end_date
 AND promotion.promo_start_date <= other.promo_end_date
GROUP BY ALL
HAVING count(*) > 1
