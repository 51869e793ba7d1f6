WITH RECURSIVE strong AS (
    FROM $item_pairs WHERE 20 * baskets_both >= baskets_a + baskets_b - baskets_both
), linked(item_key, partner) AS (
    SELECT item_a, item_b FROM strong UNION ALL SELECT item_b, item_a FROM strong
), reachable(item_key, reached) AS (
    SELECT DISTINCT item_key, item_key FROM $basket_items
    UNION
    SELECT reachable.item_key, partner FROM reachable JOIN linked ON linked.item_key = reached
)
SELECT item_key, min(reached) AS group_key, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.item_key = reachable.item_key) AS links
FROM reachable
GROUP BY item_key
