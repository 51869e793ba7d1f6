WITH days AS (
    SELECT calendar_date, count(order_id) AS orders, count(DISTINCT customer_id) AS customers,
           coalesce(sum(total_basket_value), 0) AS basket_value,
           coalesce(sum(service_fee), 0) AS service_fees,
           coalesce(sum(courier_base_fee), 0) AS courier_fees
    FROM $calendar_dim LEFT JOIN $order_fact ON order_date = calendar_date
    GROUP BY calendar_date
), newcomers AS (
    SELECT first_order_date AS calendar_date, count(*) AS found FROM $customer_dim GROUP BY ALL
)
SELECT calendar_date, orders, customers, coalesce(found, 0) AS new_customers,
       basket_value, service_fees, courier_fees,
       sum(basket_value) OVER (ORDER BY calendar_date ROWS 6 PRECEDING) AS basket_value_7d
FROM days LEFT JOIN newcomers USING (calendar_date)
