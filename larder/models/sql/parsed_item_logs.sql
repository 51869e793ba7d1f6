WITH fields AS (
    SELECT log_item_id, item_key, log_time,
           [CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END
            FOR v IN json_extract(document, [
                '$.brand_name', '$.item_category', '$.price_attributes[0].currency',
                '$.name[0].lang', '$.name[0].value', '$.name[1].lang', '$.name[1].value'])
           ] AS texts,
           [CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR regexp_full_match(v ->> '$', '-?\d+(\.\d+)?') THEN v ->> '$' END
            FOR v IN json_extract(document, [
                '$.number_of_units', '$.weight_in_grams',
                '$.price_attributes[0].product_base_price',
                '$.price_attributes[0].vat_rate_in_percent'])
           ] AS numbers
    FROM $log_documents
), typed AS (
    SELECT *,
           abs(try_cast(numbers[3] AS DECIMAL(10, 4))) AS price,
           try_cast(numbers[4] AS DECIMAL(10, 2)) AS vat_rate
    FROM fields
)
SELECT log_item_id, item_key, log_time, texts[1] AS brand_name, texts[2] AS item_category,
       if(texts[6] = 'en' AND texts[4] IS DISTINCT FROM 'en', texts[7], texts[5]) AS product_name,
       try_cast(try_cast(numbers[1] AS DECIMAL(18, 0)) AS INTEGER) AS number_of_units,
       try_cast(try_cast(numbers[2] AS DECIMAL(18, 0)) AS INTEGER) AS weight_in_grams,
       trim(texts[3], ' ') AS currency,
       price AS product_base_price,
       price::DOUBLE / nullif(1 + vat_rate::DOUBLE / 100, 0) AS product_base_price_ex_vat,
       vat_rate
FROM typed
