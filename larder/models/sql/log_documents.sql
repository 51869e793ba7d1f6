-- Each item log once, with its time read and its payload as JSON if that is valid.
SELECT DISTINCT log_item_id, item_key,
       CASE WHEN regexp_full_match(time_log_created_utc,
                     '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
            THEN try_cast(rtrim(time_log_created_utc, 'Z') AS TIMESTAMP) END AS log_time,
       CASE WHEN json_valid(payload) THEN payload END AS document
FROM item_logs
