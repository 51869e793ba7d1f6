SELECT file_name, line_no,
       try_cast(fields[1] AS DATE) AS promo_start_date,
       try_cast(fields[2] AS DATE) AS promo_end_date,
       fields[3] AS item_key,
       fields[4] AS promo_type,
       try_cast(fields[5] AS INTEGER) AS discount_in_percentage
FROM $judged_csv_lines
WHERE source = 'promo_csv' AND line_no > 1 AND reason IS NULL
