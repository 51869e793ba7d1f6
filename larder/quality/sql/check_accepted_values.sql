WITH history AS $item_history
SELECT column_name, value, count(*) AS row_count, count(DISTINCT item_key) AS item_count
FROM (
    SELECT 'currency' AS column_name, currency AS value, item_key FROM history
    WHERE currency != 'EUR'
    UNION ALL
    SELECT 'item_category', item_category, item_key FROM history
    WHERE item_category NOT IN ('Chocolate', 'Crisps', 'Biscuits', 'Nuts', 'Sweets',
                                'Soft Drinks', 'Ice Cream', 'Dried Fruit')
    UNION ALL
    SELECT 'promo_type', promo_type, item_key FROM promos WHERE promo_type != 'discount'
)
GROUP BY ALL
