-- The rows that three runs write. The enclosing statement supplies "offered": what each run
-- (run_no) forms from the input it sees, with the business time of every row (marked_time).
WITH first_run AS (
    FROM offered WHERE run_no = 1
), second_run AS (
    FROM first_run WHERE (SELECT max(marked_time) FROM first_run) IS NOT NULL
    UNION ALL
    FROM offered
    WHERE run_no = 2 AND ((SELECT max(marked_time) FROM first_run) IS NULL
                          OR marked_time > (SELECT max(marked_time) FROM first_run))
), third_run AS (
    FROM second_run WHERE (SELECT max(marked_time) FROM second_run) IS NOT NULL
    UNION ALL
    FROM offered
    WHERE run_no = 3 AND ((SELECT max(marked_time) FROM second_run) IS NULL
                          OR marked_time > (SELECT max(marked_time) FROM second_run))
)
SELECT * EXCLUDE (marked_time) FROM third_run
