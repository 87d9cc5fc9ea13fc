SELECT DISTINCT
    nullif(subdivision_name, '') AS state_name,
    nullif(string_split(code, '-')[2], '') AS state_code,
    country_code,
    nullif(code, '') AS country_state
FROM regions_raw
WHERE country_code = 'US'
