-- uses: code_statuses
SELECT
    column_name, code, count(*) AS n_arrivals,
    min(arrival_date) AS first_seen, max(arrival_date) AS last_seen
FROM code_statuses
WHERE status = 'unlisted'
GROUP BY ALL
