-- uses: read_airport_csv
SELECT DISTINCT
    edition,
    nullif(ident, '') AS airport_id,
    nullif(name, '') AS airport_name,
    nullif(type, '') AS airport_type,
    nullif(iso_region, '') AS region,
    coalesce(nullif(municipality, ''), 'NA') AS municipality,
    numbers[1] AS coordinate_x,
    numbers[2] AS coordinate_y
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(piece, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(piece AS DOUBLE)) THEN TRY_CAST(piece AS DOUBLE) END
        FOR piece IN string_split(coordinates, ',')
    ] AS numbers
    FROM (
        SELECT 'old' AS edition, * FROM airports_raw
        UNION ALL BY NAME
        SELECT 'new' AS edition, * EXCLUDE (elevation_ft) FROM read_airport_csv
    )
)
WHERE iso_country = 'US'
