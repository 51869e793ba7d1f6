-- The items of each basket, once each.
SELECT DISTINCT order_id, item_key FROM $basket_lines WHERE item_key IS NOT NULL
