WITH RECURSIVE held AS $basket_items,
totals AS (SELECT count(DISTINCT order_id) AS baskets FROM held),
holders(order_id, members) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM held
    UNION ALL
    SELECT order_id, list_append(members, item_key)
    FROM holders JOIN held USING (order_id)
    WHERE len(members) = 0 OR item_key > members[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY members, item_key)
            >= (SELECT greatest(baskets, 2000) FROM totals)
)
SELECT array_to_string(members, '|') AS items, len(members)::INTEGER AS set_size,
       count(*) AS baskets, count(*) / (SELECT baskets FROM totals) AS support
FROM holders
WHERE len(members) > 0
GROUP BY members
