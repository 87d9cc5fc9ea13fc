-- uses: table_keys
SELECT
    table_name,
    key_column,
    n_rows,
    CASE table_name
        WHEN 'airport' THEN (SELECT count(DISTINCT [region]) FROM airport)
        WHEN 'demographics' THEN (SELECT count(DISTINCT state_code) FROM demographics)
        WHEN 'arrivals' THEN (SELECT count(DISTINCT (residency, arrival_state)) FROM arrivals)
        WHEN 'calendar' THEN 12
        ELSE 0
    END AS n_partitions,
    n_null = 0 AS key_filled,
    n_repeated = 0 AS key_unique
FROM table_keys
