WITH logs AS (
    SELECT *, document ->> '$.time_item_created_in_source_utc' AS created
    FROM $log_documents
    WHERE item_key IS NOT NULL
)
SELECT logs.item_key,
       min(try_cast(rtrim(created, 'Z') AS TIMESTAMP)) FILTER (regexp_full_match(created,
           '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?'))
           AS created_in_source,
       count(*) AS logs,
       min(log_time) AS first_log,
       max(log_time) AS last_log,
       count(record_valid_from) AS versions,
       bool_or(record_valid_from IS NOT NULL AND record_valid_to IS NULL) AS is_current
FROM logs LEFT JOIN $item_history USING (log_item_id)
GROUP BY logs.item_key
