-- uses: missing_flags
WITH counts AS (
    SELECT file_year, file_month, name AS column_name, count(*) AS n,
        count(*) FILTER (value) AS n_missing
    FROM (UNPIVOT missing_flags ON COLUMNS(* EXCLUDE (file_year, file_month)))
    GROUP BY ALL
), beside AS (
    SELECT *, sum(n) OVER w - n AS other_n, sum(n_missing) OVER w - n_missing AS other_missing
    FROM counts
    WINDOW w AS (PARTITION BY column_name)
)
SELECT
    file_year, file_month, column_name, n_missing,
    n_missing / n AS missing_share,
    other_missing / nullif(other_n, 0) AS other_share,
    10 * abs(n_missing * other_n - other_missing * n) > n * other_n AS drifted
FROM beside
