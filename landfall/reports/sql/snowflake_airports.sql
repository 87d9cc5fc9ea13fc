-- uses: airport, country, region
SELECT
    a.region,
    airport_type,
    min(state_name) AS state_name,
    min(country_name) AS country_name,
    count(DISTINCT airport_id) AS n_airports,
    count(DISTINCT nullif(municipality, 'NA')) AS n_municipalities
FROM airport a
LEFT JOIN region r ON r.country_state = a.region
LEFT JOIN country USING (country_code)
GROUP BY ALL
