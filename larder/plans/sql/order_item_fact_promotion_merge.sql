-- The line fact, with the last standing state of each logged promotion in place of the list.
WITH promos AS (
    SELECT promo_start_date, promo_end_date, item_key, promo_type, discount_in_percentage
    FROM promo_logs
    QUALIFY row_number() OVER (PARTITION BY promo_key ORDER BY arrived_at DESC) = 1
        AND withdrawn IS NOT TRUE
)
FROM $order_item_fact
