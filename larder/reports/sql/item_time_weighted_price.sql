WITH months AS (
    SELECT min(calendar_date) AS price_month,
           min(calendar_date)::TIMESTAMP AS opens,
           (max(calendar_date) + 1)::TIMESTAMP AS closes
    FROM $calendar_dim
    GROUP BY year, month
), parts AS (
    SELECT item_key, price_month, product_base_price AS price,
           epoch_us(least(record_valid_to, closes)) - epoch_us(greatest(record_valid_from, opens))
               AS micros
    FROM $item_history
    JOIN months ON record_valid_from < closes AND opens < coalesce(record_valid_to, 'infinity')
)
SELECT item_key, price_month, count(*) AS versions, sum(micros)::BIGINT AS covered_micros,
       sum(price::DOUBLE * micros) / sum(micros) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM parts
GROUP BY ALL
