-- uses: arrivals, merge_arrival_updates
SELECT
    arrival_date,
    entry_port,
    count(*) FILTER (is_new) AS n_arrivals,
    count(*) FILTER (is_new AND departure_date <> '1960-01-01') AS n_departed,
    count(*) FILTER (NOT is_new) AS n_before
FROM (
    SELECT *, true AS is_new FROM merge_arrival_updates
    UNION ALL BY NAME SELECT *, false AS is_new FROM arrivals
)
GROUP BY arrival_date, entry_port
HAVING n_arrivals > 0
