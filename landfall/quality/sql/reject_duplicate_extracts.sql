SELECT
    TRY_CAST(floor(i94yr) AS INTEGER) AS file_year,
    TRY_CAST(floor(i94mon) AS INTEGER) AS file_month,
    count(*) AS n_rows,
    count(*) - count(DISTINCT t) AS n_repeated_rows,
    n_repeated_rows = 0 AS accepted
FROM arrivals_raw t
GROUP BY 1, 2
