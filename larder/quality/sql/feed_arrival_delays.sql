WITH states AS (
    SELECT 'item_logs' AS feed, min(arrived_at) AS first_arrival, log_time AS happened_at
    FROM item_logs JOIN $log_documents USING (log_item_id)
    GROUP BY log_item_id, log_time
    UNION ALL
    SELECT 'purchase_logs', first_arrival, order_time
    FROM (SELECT * EXCLUDE (arrived_at), min(arrived_at) AS first_arrival
          FROM $timed_purchases GROUP BY ALL)
), bands AS (
    SELECT feed, first_arrival < happened_at AS dated_ahead,
           list_min([hours FOR hours IN [0, 1, 6, 24, 168, 720, 2160]
                     IF first_arrival BETWEEN happened_at AND happened_at + to_hours(hours)])
               AS within_hours,
           count(*) AS states
    FROM states
    WHERE happened_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       if(dated_ahead, NULL,
          sum(states) OVER (PARTITION BY feed, dated_ahead ORDER BY within_hours NULLS LAST)
              / sum(states) OVER (PARTITION BY feed, dated_ahead)) AS share_arrived
FROM bands
