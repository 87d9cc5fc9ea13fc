SELECT
    d::DATE AS date,
    day(d)::INTEGER AS day,
    weekofyear(d)::INTEGER AS week,
    month(d)::INTEGER AS month,
    year(d)::INTEGER AS year,
    (dayofweek(d) + 1)::INTEGER AS weekday
FROM generate_series(DATE '2015-12-01', DATE '2022-01-01', INTERVAL 1 DAY) AS days(d)
