SELECT order_id, position, entry.item_key, order_timestamp::DATE AS order_date,
       promo_id IS NOT NULL AS had_promotion,
       promo_id,
       if(promo_id IS NULL, 0, discount_in_percentage) AS discount
FROM $basket_lines AS entry
LEFT JOIN $promotion_dim AS promotion
       ON promotion.item_key = entry.item_key
      AND order_timestamp::DATE BETWEEN promo_start_date AND promo_end_date
