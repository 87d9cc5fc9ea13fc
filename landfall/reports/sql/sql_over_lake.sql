-- uses: arrivals, region
SELECT
    state_code,
    year(arrival_date)::INTEGER AS year,
    month(arrival_date)::INTEGER AS month,
    min(state_name) AS state_name,
    count(DISTINCT a) AS n_arrivals,
    count(DISTINCT residency) AS n_countries
FROM arrivals a JOIN region ON state_code = arrival_state
WHERE year(arrival_date) = 2016
GROUP BY ALL
