SELECT date_trunc('month', order_date)::DATE AS order_month, currency, vat_rate,
       count(*) AS lines,
       sum(paid * product_price)::DECIMAL(38, 6) AS gross_value,
       fsum(paid::DOUBLE * product_price_ex_vat) AS net_value,
       count(*) FILTER (product_price_ex_vat IS NULL) AS lines_without_net
FROM (
    SELECT *, item_count::DECIMAL(38, 0) * (100 - coalesce(discount, 0)::BIGINT) * 0.01 AS paid
    FROM $priced_lines
    WHERE product_price IS NOT NULL AND item_count IS NOT NULL
)
GROUP BY ALL
