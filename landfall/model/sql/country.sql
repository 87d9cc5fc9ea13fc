SELECT DISTINCT nullif(name, '') AS country_name, nullif(code, '') AS country_code
FROM countries_raw
