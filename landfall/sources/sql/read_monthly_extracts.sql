-- uses: extract_rows
SELECT
    file_year,
    file_month,
    count(*) AS n_rows,
    min(arrival_date) AS first_arrival,
    max(arrival_date) AS last_arrival,
    count(*) - count(arrival_date) AS n_undated,
    count(arrival_date) - count(*) FILTER (
        year(arrival_date) = file_year AND month(arrival_date) = file_month
    ) AS n_other_month
FROM extract_rows
GROUP BY ALL
