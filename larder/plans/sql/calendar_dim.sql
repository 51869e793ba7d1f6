SELECT d::DATE AS calendar_date, year(d) AS year, month(d) AS month, day(d) AS day,
       dayofweek(d) AS day_of_week
FROM generate_series(DATE '2020-01-01', DATE '2024-12-30', INTERVAL 1 DAY) AS days(d)
