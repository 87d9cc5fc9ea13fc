-- uses: table_keys
WITH cells AS (
    SELECT
        'airport' AS table_name,
        [airport_id, airport_name, airport_type, region, municipality] AS texts,
        [coordinate_x IS NULL, coordinate_y IS NULL] AS other_nulls
    FROM airport
    UNION ALL SELECT 'country', [country_name, country_code], [] FROM country
    UNION ALL SELECT 'region', [state_name, state_code, country_code, country_state], [] FROM region
    UNION ALL SELECT 'demographics', [city_name, state_code, race], [] FROM demographics
    UNION ALL SELECT
        'arrivals',
        [entry_port, arrival_state, gender, airline, flight_number, visa_type],
        [
            immi_id IS NULL, residency IS NULL, arrival_date IS NULL, transportation IS NULL,
            departure_date IS NULL, age IS NULL, travel_purpose IS NULL, birth_year IS NULL
        ]
    FROM arrivals
)
SELECT
    table_name,
    n_rows,
    coalesce(sum(len(texts) - list_count(texts) + len([x FOR x IN other_nulls IF x])), 0)::BIGINT
        AS n_null_cells,
    coalesce(sum(list_sum([length(text) FOR text IN texts])), 0)::BIGINT AS n_text_chars
FROM table_keys LEFT JOIN cells USING (table_name)
GROUP BY table_name, n_rows
