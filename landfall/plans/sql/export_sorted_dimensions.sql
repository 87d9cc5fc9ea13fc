-- uses: airport, country, region
SELECT
    table_name,
    row_number() OVER (
        PARTITION BY table_name ORDER BY sort_value NULLS FIRST, key_value NULLS FIRST
    ) AS position,
    sort_value,
    key_value
FROM (
    SELECT 'airport' AS table_name, region AS sort_value, airport_id AS key_value FROM airport
    UNION ALL SELECT 'country', country_name, country_code FROM country
    UNION ALL SELECT 'region', state_name, country_state FROM region
)
