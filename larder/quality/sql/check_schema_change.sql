WITH files AS (
    SELECT source, file_name, names, coalesce(header, []) AS found,
           count(*) FILTER (line_no > 1) AS data_lines
    FROM $judged_csv_lines
    GROUP BY ALL
)
SELECT source, file_name,
       coalesce(array_to_string([n FOR n IN names IF n NOT IN found], ','), '') AS missing_columns,
       coalesce(array_to_string([n FOR n IN found IF n NOT IN names], ','), '') AS extra_columns,
       found = names AS accepted,
       data_lines
FROM files
