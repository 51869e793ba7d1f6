SELECT log_item_id, item_key, position::INTEGER AS position,
       CASE WHEN json_type(entry, '$.lang') = 'VARCHAR' THEN entry ->> '$.lang' END AS lang,
       CASE WHEN json_type(entry, '$.value') = 'VARCHAR' THEN entry ->> '$.value' END AS name
FROM (
    SELECT log_item_id, item_key,
           unnest(names) AS entry, generate_subscripts(names, 1) AS position
    FROM (SELECT *, json_extract(document, '$.name[*]') AS names FROM $log_documents)
)
