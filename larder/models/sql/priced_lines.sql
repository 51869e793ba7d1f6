-- The order-line fact, with the VAT rate of the version that priced each line.
WITH lines AS (
    SELECT customer_id, order_id, nullif(item_key, '') AS item_id,
           order_timestamp::DATE AS order_date, order_timestamp,
           sum(item_count)::BIGINT AS item_count
    FROM $basket_lines
    GROUP BY ALL
)
SELECT customer_id, order_id, md5(concat(order_id, item_id, order_timestamp)) AS order_item_id,
       item_id, order_date, order_timestamp, item_count,
       product_name, brand_name, item_category, currency,
       product_base_price AS product_price, product_base_price_ex_vat AS product_price_ex_vat,
       weight_in_grams,
       promo_id IS NOT NULL AS had_promotion,
       promo_id,
       if(promo_id IS NULL, 0, discount_in_percentage) AS discount,
       vat_rate
FROM lines
LEFT JOIN $item_history AS version
       ON version.item_key = item_id
      AND record_valid_from <= order_timestamp
      AND order_timestamp < coalesce(record_valid_to, 'infinity')
LEFT JOIN $promotion_dim AS promotion
       ON promotion.item_key = version.item_key
      AND order_date BETWEEN promo_start_date AND promo_end_date
QUALIFY row_number() OVER (
    PARTITION BY order_id, item_id ORDER BY discount_in_percentage DESC NULLS LAST, promo_id) = 1
