-- Every purchase row, with its time text read as order_time.
SELECT *,
       CASE WHEN regexp_full_match(time_order_received_utc,
                     '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
            THEN try_cast(rtrim(time_order_received_utc, 'Z') AS TIMESTAMP) END AS order_time
FROM purchase_logs
