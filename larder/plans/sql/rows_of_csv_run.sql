-- What a full build forms from the files of the runs up to "this_run": each table's totals, and
-- the rows of the tables that load above a mark. The enclosing statement supplies the records.
WITH item_logs AS (FROM log_records WHERE run_no <= (FROM this_run)),
purchase_logs AS (FROM purchase_records WHERE run_no <= (FROM this_run)),
usable_logs AS (
    FROM item_logs
    WHERE log_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_item_id ORDER BY file_name DESC, line_no DESC) = 1
), usable_purchases AS (
    FROM purchase_logs WHERE purchase_key IS NOT NULL
)
SELECT (FROM this_run) AS run_no, * FROM (
    FROM $warehouse_build WHERE layer = 'raw'
    UNION ALL BY NAME
    (WITH item_logs AS (FROM usable_logs), purchase_logs AS (FROM usable_purchases)
     FROM $warehouse_build WHERE layer != 'raw' UNION ALL BY NAME FROM $scheduled_table_rows))
