-- Typed rows of the city list, which have no file name, and of the new city files.
-- uses: line_fields
WITH texts AS (
    SELECT file_name, fields FROM line_fields WHERE separator = ';'
    UNION ALL SELECT NULL, list_value(*COLUMNS(*)) FROM demographics_raw
), figures AS (
    SELECT
        *,
        [TRY_CAST(regexp_extract(f, '^ *[+-]?[0-9]+ *$') AS INTEGER) FOR f IN fields] AS ints,
        [
            CASE WHEN regexp_full_match(f, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(f AS DOUBLE)) THEN TRY_CAST(f AS DOUBLE) END
            FOR f IN fields
        ] AS doubles
    FROM texts
)
SELECT
    file_name, fields[1] AS city, fields[2] AS state, doubles[3] AS median_age,
    ints[4] AS male_population, ints[5] AS female_population, ints[6] AS total_population,
    ints[7] AS number_of_veterans, ints[8] AS foreign_born, doubles[9] AS average_household_size,
    fields[10] AS state_code, fields[11] AS race, ints[12] AS "count"
FROM figures
