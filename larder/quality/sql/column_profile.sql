-- The type and null count of each column of "profiled", which the enclosing statement supplies.
SELECT column_name, unnest(facts)
FROM (
    UNPIVOT (
        SELECT {data_type: replace(replace(replace(lower(typeof(any_value(COLUMNS(*)))),
                    'varchar', 'string'), 'integer', 'int'), 'timestamp', 'timestamp_ntz'),
                row_count: count(*),
                null_count: count(*) - count(COLUMNS(*))}
        FROM profiled
    ) ON COLUMNS(*) INTO NAME column_name VALUE facts
)
