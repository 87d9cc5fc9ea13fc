-- uses: missing_flags
WITH missing AS (
    SELECT 'airports_raw' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM airports_raw) ON COLUMNS(*))
    UNION ALL SELECT 'demographics_raw', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM demographics_raw) ON COLUMNS(*))
    UNION ALL SELECT 'arrivals_raw', *
    FROM (
        UNPIVOT (
            SELECT count(nullif(COLUMNS(* EXCLUDE (file_year, file_month)), false))
            FROM missing_flags
        ) ON COLUMNS(*)
    )
), sizes AS (
    SELECT 'airports_raw' AS table_name, count(*) AS n_rows, count(DISTINCT t) AS n_distinct
    FROM airports_raw t
    UNION ALL SELECT 'demographics_raw', count(*), count(DISTINCT t) FROM demographics_raw t
    UNION ALL SELECT 'arrivals_raw', count(*), count(DISTINCT t) FROM arrivals_raw t
)
SELECT
    table_name, name AS column_name, n_rows, value AS n_missing,
    n_rows - n_distinct AS n_repeated_rows
FROM missing JOIN sizes USING (table_name)
