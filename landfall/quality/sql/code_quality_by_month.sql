-- uses: code_statuses
SELECT *, n_arrivals / sum(n_arrivals) OVER (PARTITION BY month_start, column_name) AS share
FROM (
    SELECT
        date_trunc('month', arrival_date)::DATE AS month_start, column_name, status,
        count(*) AS n_arrivals
    FROM code_statuses
    WHERE column_name <> 'transportation'
    GROUP BY ALL
)
