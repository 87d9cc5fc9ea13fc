-- uses: table_keys
SELECT *, n_bad = 0 AS passed
FROM (
    SELECT
        table_name,
        unnest(['not_null', 'unique', 'not_empty']) AS check_name,
        key_column,
        n_rows,
        unnest([n_null, n_repeated, (n_rows = 0)::BIGINT]) AS n_bad
    FROM table_keys
)
