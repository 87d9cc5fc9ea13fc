-- uses: city_records
SELECT DISTINCT
    if(file_name IS NULL, 'old', 'new') AS edition,
    coalesce(nullif(city, ''), 'NA') AS city_name,
    coalesce(nullif(state_code, ''), 'NA') AS state_code,
    coalesce(median_age, 0) AS median_age,
    coalesce(male_population, 0) AS male_population,
    coalesce(female_population, 0) AS female_population,
    coalesce(total_population, 0) AS total_population,
    coalesce(foreign_born, 0) AS foreign_born,
    coalesce(average_household_size, 0) AS avg_household_size,
    coalesce(nullif(race, ''), 'NA') AS race,
    coalesce("count", 0) AS race_population
FROM city_records
