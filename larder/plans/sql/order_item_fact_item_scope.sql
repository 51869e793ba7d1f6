SELECT DISTINCT customer_id, order_id,
       md5(concat_ws('', order_id, entry.item_key, order_timestamp)) AS order_item_id,
       entry.item_key AS item_id, order_timestamp::DATE AS order_date, order_timestamp, item_count,
       product_name, brand_name, item_category, currency,
       product_base_price AS product_price, product_base_price_ex_vat AS product_price_ex_vat,
       weight_in_grams,
       promo_id IS NOT NULL AS had_promotion,
       promo_id,
       if(promo_id IS NULL, 0, discount_in_percentage) AS discount
FROM $basket_lines AS entry
LEFT JOIN $item_history AS version
       ON version.item_key = if(customer_id IS NULL, NULL, entry.item_key)
      AND record_valid_from <= order_timestamp
      AND order_timestamp <= coalesce(record_valid_to, 'infinity')
LEFT JOIN $promotion_dim AS promotion
       ON promotion.item_key = version.item_key
      AND order_timestamp::DATE BETWEEN promo_start_date AND promo_end_date
