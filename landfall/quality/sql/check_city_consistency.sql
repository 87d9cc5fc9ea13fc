-- uses: demographics
SELECT
    city_name,
    state_code,
    count(*) AS n_rows,
    count(DISTINCT race) AS n_races,
    count(DISTINCT (
        median_age, male_population, female_population, total_population, foreign_born,
        avg_household_size
    )) > 1 AS figures_differ,
    bool_or(male_population::BIGINT + female_population <> total_population) AS sexes_mismatch,
    bool_or(race_population > total_population) AS race_exceeds_total
FROM demographics
GROUP BY city_name, state_code
HAVING figures_differ OR sexes_mismatch OR race_exceeds_total OR n_rows > n_races
