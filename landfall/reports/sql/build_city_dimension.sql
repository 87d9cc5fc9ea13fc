-- uses: demographics, region, airport, arrivals, split_port_labels
SELECT
    town || ', ' || state_code AS city_key,
    city_name,
    state_code,
    (SELECT min(state_name) FROM region r WHERE r.state_code = c.state_code) AS state_name,
    total_population,
    foreign_born,
    median_age,
    foreign_born / nullif(total_population, 0) AS foreign_born_share,
    largest_race,
    (
        SELECT count(DISTINCT airport_id) FROM airport
        WHERE region = 'US-' || c.state_code
            AND municipality <> 'NA' AND lower(trim(municipality, ' ')) = town
    ) AS n_airports,
    (
        SELECT count(*) FROM split_port_labels p
        WHERE p.state_code = c.state_code AND lower(p.city) = town
    ) AS n_ports,
    (
        SELECT count(*) FROM split_port_labels p JOIN arrivals ON entry_port = port_code
        WHERE p.state_code = c.state_code AND lower(p.city) = town
    ) AS n_arrivals
FROM (
    SELECT
        lower(trim(city_name, ' ')) AS town,
        state_code,
        min(trim(city_name, ' ')) AS city_name,
        max(total_population) AS total_population,
        max(foreign_born) AS foreign_born,
        max(median_age) AS median_age,
        first(race ORDER BY race_population DESC, race) AS largest_race
    FROM demographics
    WHERE city_name <> 'NA' AND state_code <> 'NA'
    GROUP BY 1, 2
) c
