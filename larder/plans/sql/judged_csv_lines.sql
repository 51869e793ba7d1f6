-- Every CSV line after a header, with its unquoted fields and the reason to reject it, if any.
WITH layouts(source, names, kinds) AS (
    VALUES ('item_log_csv',
            ['log_item_id', 'item_key', 'time_log_created_utc', 'payload'],
            ['text', 'text', 'text', 'text']),
           ('promo_csv',
            ['promo_start_date', 'promo_end_date', 'item_key', 'promo_type',
             'discount_in_percentage'],
            ['date', 'date', 'text', 'text', 'whole']),
           ('purchase_log_csv',
            ['time_order_received_utc', 'purchase_key', 'customer_key',
             'delivery_distance_line_meters', 'service_fee', 'courier_base_fee',
             'total_basket_value', 'item_basket_description'],
            ['text', 'text', 'text', 'whole', 'amount', 'amount', 'amount', 'text'])
), lines AS (
    SELECT 'item_log_csv' AS source, file_name, line_no, line FROM item_log_csv
    UNION ALL SELECT 'promo_csv', file_name, line_no, line FROM promo_csv
    UNION ALL SELECT 'purchase_log_csv', file_name, line_no, line FROM purchase_log_csv
), split AS (
    SELECT *,
           max(CASE line_no WHEN 1 THEN string_split(lower(line), ',') END)
               OVER (PARTITION BY source, file_name) AS header,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') AS well_formed,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS fields
    FROM lines JOIN layouts USING (source)
), checked AS (
    SELECT *,
           [names[i] FOR i IN generate_series(1, len(names)) IF NOT CASE kinds[i]
               WHEN 'date' THEN regexp_full_match(fields[i], '\d{4}-\d\d-\d\d')
                                AND try_cast(fields[i] AS DATE) IS NOT NULL
               WHEN 'whole' THEN regexp_full_match(fields[i], '-?\d+')
                                 AND try_cast(fields[i] AS INTEGER) IS NOT NULL
               WHEN 'amount' THEN regexp_full_match(fields[i], '-?\d{1,8}(\.\d{1,2})?')
               ELSE true END AND fields[i] IS NOT NULL] AS misfits
    FROM split
)
SELECT source, file_name, line_no, line, names, header, fields,
       CASE WHEN header IS DISTINCT FROM names THEN 'header'
            WHEN NOT well_formed OR len(fields) != len(names) THEN 'shape'
            WHEN len(misfits) > 0 THEN 'type' END AS reason,
       CASE reason WHEN 'type' THEN misfits[1] END AS bad_column
FROM checked
