SELECT md5(concat_ws('', promo_start_date, promo_type, item_key)) AS promo_id, *
FROM $staged_promotions
