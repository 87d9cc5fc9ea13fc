-- uses: cities
SELECT
    state_code,
    count(*) AS n_cities,
    sum(total_population)::BIGINT AS total_population,
    sum(male_population)::BIGINT AS male_population,
    sum(female_population)::BIGINT AS female_population,
    sum(foreign_born)::BIGINT AS foreign_born,
    sum(foreign_born) / nullif(sum(total_population), 0) AS foreign_born_share,
    sum(median_age * weight) / sum(weight) AS mean_city_age
FROM (
    SELECT *, CASE WHEN median_age > 0 AND total_population > 0 THEN total_population END AS weight
    FROM cities
)
GROUP BY state_code
