FROM (
    SELECT order_id,
           unnest([CASE WHEN order_date < '2020-01-01' THEN 'before_calendar'
                        WHEN order_date > '2024-12-30' THEN 'after_calendar' END,
                   CASE WHEN order_timestamp > arrived_at THEN 'after_arrival' END]) AS rule,
           order_timestamp
    FROM $winning_purchases
)
WHERE rule IS NOT NULL
