WITH entries AS (
    SELECT *, order_timestamp::DATE AS order_date FROM $basket_lines WHERE position <= 9
), matches AS (
    SELECT order_id, version.*
    FROM entries JOIN $item_history AS version USING (item_key)
    WHERE customer_id IS NOT NULL
      AND record_valid_from <= order_timestamp
      AND order_timestamp <= coalesce(record_valid_to, 'infinity')
)
SELECT DISTINCT customer_id, order_id,
       md5(concat_ws('', order_id, entries.item_key, order_timestamp)) AS order_item_id,
       entries.item_key AS item_id, order_date, order_timestamp, item_count,
       product_name, brand_name, item_category, currency,
       product_base_price AS product_price, product_base_price_ex_vat AS product_price_ex_vat,
       weight_in_grams,
       promo_id IS NOT NULL AS had_promotion,
       promo_id,
       if(promo_id IS NULL, 0, discount_in_percentage) AS discount
FROM entries
LEFT JOIN matches USING (order_id)
LEFT JOIN $promotion_dim AS promotion
       ON promotion.item_key = matches.item_key
      AND order_date BETWEEN promo_start_date AND promo_end_date
