-- uses: airport_editions
SELECT
    airport_id,
    CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change,
    coalesce(len(old), 0) AS n_old,
    coalesce(len(new), 0) AS n_new
FROM (
    SELECT
        airport_id,
        list(details ORDER BY details) FILTER (edition = 'old') AS old,
        list(details ORDER BY details) FILTER (edition = 'new') AS new
    FROM (
        SELECT *,
            (airport_name, airport_type, region, municipality, coordinate_x, coordinate_y) AS details
        FROM airport_editions
    )
    GROUP BY airport_id
)
WHERE airport_id IS NOT NULL AND old IS DISTINCT FROM new
