-- uses: extract_rows
SELECT
    *,
    sum(n_rows) OVER (PARTITION BY month_start ORDER BY months_late)
        / sum(n_rows) OVER (PARTITION BY month_start) AS share_so_far
FROM (
    SELECT
        date_trunc('month', arrival_date)::DATE AS month_start,
        (file_year - year(arrival_date)) * 12 + file_month - month(arrival_date) AS months_late,
        count(*) AS n_rows
    FROM extract_rows
    WHERE months_late IS NOT NULL
    GROUP BY ALL
)
