-- uses: demographics
SELECT city_name, state_code, max(COLUMNS(* EXCLUDE (city_name, state_code, race, race_population)))
FROM demographics
GROUP BY city_name, state_code
