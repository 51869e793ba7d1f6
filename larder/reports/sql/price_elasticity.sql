WITH points AS (
    SELECT item_category, item_id,
           ln(product_price::DOUBLE * (100 - discount) / 100) AS x, ln(item_count) AS y
    FROM $order_item_fact
    WHERE item_category IS NOT NULL AND item_count BETWEEN 1 AND 1000
      AND product_price > 0 AND product_price <= 1000 AND discount BETWEEN 0 AND 99
), centred AS (
    SELECT item_category, item_id, x - avg(x) OVER item AS x, y - avg(y) OVER item AS y
    FROM points
    WINDOW item AS (PARTITION BY item_category, item_id)
)
SELECT item_category, count(*) AS lines, count(DISTINCT item_id) AS items,
       CASE WHEN sum(x * x) >= 1e-9 THEN round(sum(x * y) / sum(x * x), 6) END AS elasticity
FROM centred
GROUP BY item_category
