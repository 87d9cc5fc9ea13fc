-- uses: airport, arrivals, split_port_labels
SELECT
    port_code,
    city,
    state_code,
    count(DISTINCT airport_id) AS n_airports,
    coalesce(min(airport_id) FILTER (airport_type = 'major_hub'), min(airport_id)) AS airport_id,
    (SELECT count(*) FROM arrivals WHERE entry_port = port_code AND transportation = 1)
        AS n_air_arrivals
FROM split_port_labels
LEFT JOIN airport ON region = 'US-' || state_code
    AND lower(trim(nullif(municipality, 'NA'), ' ')) = lower(city)
WHERE city IS NOT NULL AND state_code IS NOT NULL
GROUP BY port_code, city, state_code
