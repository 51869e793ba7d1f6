SELECT source, file_name, line_no, reason, bad_column, line
FROM $judged_csv_lines
WHERE line_no > 1 AND reason IS NOT NULL
