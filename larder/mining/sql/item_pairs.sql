WITH held AS (SELECT *, count(*) OVER (PARTITION BY item_key) AS baskets FROM $basket_items)
SELECT a.item_key AS item_a, b.item_key AS item_b,
       count(*) AS baskets_both, a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM held) / (a.baskets * b.baskets) AS lift
FROM held AS a JOIN held AS b ON a.order_id = b.order_id AND a.item_key < b.item_key
GROUP BY a.item_key, b.item_key, a.baskets, b.baskets
HAVING count(*) >= 3
