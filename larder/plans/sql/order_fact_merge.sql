SELECT * EXCLUDE (basket, arrived_at),
       CASE WHEN arrived_at < '2024-01-01' THEN 1
            WHEN arrived_at < '2024-07-01' THEN 2
            ELSE 3 END AS run_no
FROM $winning_purchases
