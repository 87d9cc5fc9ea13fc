-- uses: arrivals, state_demographics
SELECT
    state_code,
    coalesce(n, 0) AS n_arrivals,
    total_population,
    foreign_born,
    1000 * n_arrivals / nullif(total_population, 0) AS arrivals_per_1000,
    foreign_born_share
FROM (SELECT arrival_state AS state_code, count(*) AS n FROM arrivals GROUP BY ALL)
FULL JOIN state_demographics USING (state_code)
WHERE state_code IS NOT NULL
