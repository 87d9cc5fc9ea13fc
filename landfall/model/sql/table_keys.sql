-- Size and key faults of the six tables. Demographics ids are unique and filled by definition.
-- uses: airport, country, region, demographics, arrivals, calendar
WITH keys AS (
    SELECT 'airport' AS owner, airport_id AS key FROM airport
    UNION ALL SELECT 'country', country_name FROM country
    UNION ALL SELECT 'region', country_state FROM region
    UNION ALL SELECT 'demographics', (row_number() OVER ())::VARCHAR FROM demographics
    UNION ALL SELECT 'arrivals', immi_id::VARCHAR FROM arrivals
    UNION ALL SELECT 'calendar', date::VARCHAR FROM calendar
)
SELECT
    table_name,
    key_column,
    count(owner) AS n_rows,
    count(owner) - count(key) AS n_null,
    n_rows - count(DISTINCT key) - least(n_null, 1) AS n_repeated
FROM (
    VALUES ('airport', 'airport_id'), ('country', 'country_name'), ('region', 'country_state'),
        ('demographics', 'id'), ('arrivals', 'immi_id'), ('calendar', 'date')
) AS tables(table_name, key_column)
LEFT JOIN keys ON owner = table_name
GROUP BY table_name, key_column
