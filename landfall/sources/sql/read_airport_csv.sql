-- uses: line_fields
SELECT
    file_name, fields[1] AS ident, fields[2] AS type, fields[3] AS name,
    TRY_CAST(regexp_extract(fields[4], '^ *[+-]?[0-9]+ *$') AS INTEGER) AS elevation_ft,
    fields[5] AS continent, fields[6] AS iso_country, fields[7] AS iso_region,
    fields[8] AS municipality, fields[9] AS gps_code, fields[10] AS iata_code,
    fields[11] AS local_code, fields[12] AS coordinates
FROM line_fields
WHERE separator = ','
