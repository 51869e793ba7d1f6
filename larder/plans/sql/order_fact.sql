SELECT * EXCLUDE (basket, arrived_at) FROM $winning_purchases
