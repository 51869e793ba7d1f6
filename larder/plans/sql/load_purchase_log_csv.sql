SELECT file_name, line_no,
       fields[1] AS time_order_received_utc,
       fields[2] AS purchase_key,
       fields[3] AS customer_key,
       try_cast(fields[4] AS INTEGER) AS delivery_distance_line_meters,
       try_cast(fields[5] AS DECIMAL(10, 2)) AS service_fee,
       try_cast(fields[6] AS DECIMAL(10, 2)) AS courier_base_fee,
       try_cast(fields[7] AS DECIMAL(10, 2)) AS total_basket_value,
       fields[8] AS item_basket_description
FROM $judged_csv_lines
WHERE source = 'purchase_log_csv' AND line_no > 1 AND reason IS NULL
