-- Every promotion with the list of rules that it breaks.
SELECT *, [rule FOR rule IN [
    CASE WHEN promo_end_date < promo_start_date THEN 'end_before_start' END,
    CASE WHEN promo_type IS NULL THEN 'type_missing' END,
    CASE WHEN discount_in_percentage < 0 THEN 'discount_negative'
         WHEN discount_in_percentage > 100 THEN 'discount_high' END,
    CASE WHEN item_key IS NULL THEN 'item_missing' END,
    CASE WHEN promo_id IS NULL THEN 'id_missing' END] IF rule IS NOT NULL] AS rules
FROM $promotion_dim
