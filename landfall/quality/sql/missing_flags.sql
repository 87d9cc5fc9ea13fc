-- For each raw arrival row, whether each of its values is missing.
SELECT
    TRY_CAST(floor(i94yr) AS INTEGER) AS file_year,
    TRY_CAST(floor(i94mon) AS INTEGER) AS file_month,
    COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan')
FROM arrivals_raw
