WITH stored AS $item_history_incremental,
judged AS (
    SELECT *, EXISTS (
        FROM stored AS earlier
        WHERE earlier.item_key = version.item_key
          AND earlier.record_valid_from < version.record_valid_from
          AND coalesce(earlier.record_valid_to, 'infinity') > version.record_valid_from
    ) AS is_overlapping
    FROM stored AS version
)
SELECT item_key,
       count(*) AS versions,
       count(*) FILTER (record_valid_to IS NULL) AS open_versions,
       count(*) FILTER (is_overlapping) AS overlapping_versions,
       min(record_valid_from) FILTER (is_overlapping) AS first_overlap
FROM judged
GROUP BY item_key
HAVING overlapping_versions > 0
