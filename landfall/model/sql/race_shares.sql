-- uses: demographics, cities
SELECT state_code, race, sum(people) / nullif(any_value(population), 0) AS race_share
FROM (
    SELECT city_name, state_code, race, max(race_population) AS people FROM demographics GROUP BY ALL
)
JOIN (
    SELECT state_code, sum(total_population) AS population FROM cities GROUP BY ALL
) USING (state_code)
GROUP BY ALL
