SELECT file_name,
       bool_and(reason IS DISTINCT FROM 'header') AS accepted,
       count(*) FILTER (line_no > 1 AND reason IS NULL) AS loaded_rows,
       count(reason) FILTER (line_no > 1) AS rejected_lines,
       coalesce(sum(try_cast(fields[7] AS DECIMAL(10, 2))) FILTER (line_no > 1 AND reason IS NULL),
                0) AS basket_value
FROM $judged_csv_lines
WHERE source = 'purchase_log_csv'
GROUP BY file_name
