-- uses: arrivals, state_demographics
SELECT
    airline,
    state_code,
    n_arrivals,
    n_arrivals / sum(n_arrivals) OVER (PARTITION BY airline) AS share_of_airline,
    n_arrivals / sum(n_arrivals) OVER (PARTITION BY state_code) AS share_of_state,
    total_population,
    foreign_born_share
FROM (
    SELECT airline, arrival_state AS state_code, count(*) AS n_arrivals FROM arrivals GROUP BY ALL
)
LEFT JOIN state_demographics USING (state_code)
WHERE airline IS NOT NULL AND state_code IS NOT NULL
