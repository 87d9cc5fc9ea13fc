-- uses: arrivals, demographics, split_port_labels
SELECT *, 1000 * n_arrivals / nullif(total_population, 0) AS arrivals_per_1000
FROM (
    SELECT
        lower(city) AS city, state_code, residency, count(*) AS n_arrivals,
        count(DISTINCT entry_port)::INTEGER AS n_ports
    FROM arrivals JOIN split_port_labels ON port_code = entry_port
    WHERE city IS NOT NULL AND state_code IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT
        lower(trim(city_name, ' ')) AS city, state_code,
        max(total_population) AS total_population, max(foreign_born) AS foreign_born
    FROM demographics
    GROUP BY ALL
) USING (city, state_code)
