-- uses: airport
WITH positions AS (
    SELECT *, radians(coordinate_x) AS x, radians(coordinate_y) AS y,
        abs(coordinate_x) <= 180 AND abs(coordinate_y) <= 90 AS on_globe,
        abs(coordinate_y) <= 180 AND abs(coordinate_x) <= 90 AS on_globe_if_swapped
    FROM airport
), centres AS (
    SELECT region, atan2(b, a) AS lon, atan2(c, sqrt(a * a + b * b)) AS lat
    FROM (
        SELECT
            region,
            quantile_disc(round(1000 * cos(y) * cos(x))::INTEGER, 0.5) AS a,
            quantile_disc(round(1000 * cos(y) * sin(x))::INTEGER, 0.5) AS b,
            quantile_disc(round(1000 * sin(y))::INTEGER, 0.5) AS c
        FROM positions WHERE on_globe GROUP BY region HAVING count(*) >= 3
    )
), measured AS (
    SELECT
        *,
        if(on_globe, 2 * 6371 * asin(sqrt(
            sin((lat - y) / 2) ^ 2 + cos(y) * cos(lat) * sin((lon - x) / 2) ^ 2
        )), NULL) AS distance_km,
        if(on_globe_if_swapped, 2 * 6371 * asin(sqrt(
            sin((lat - x) / 2) ^ 2 + cos(x) * cos(lat) * sin((lon - y) / 2) ^ 2
        )), NULL) AS swapped_km
    FROM positions LEFT JOIN centres USING (region)
), limits AS (
    SELECT region, greatest(5 * quantile_disc(round(distance_km), 0.5), 100) AS limit_km
    FROM measured GROUP BY region
)
SELECT
    airport_id, region, coordinate_x, coordinate_y, distance_km,
    CASE WHEN coordinate_x IS NULL OR coordinate_y IS NULL THEN 'missing'
        WHEN distance_km <= limit_km THEN NULL
        WHEN swapped_km <= limit_km THEN 'swapped'
        WHEN NOT on_globe THEN 'off_globe'
        WHEN lon IS NULL THEN 'unjudged'
        ELSE 'far_from_state' END AS fault
FROM measured LEFT JOIN limits USING (region)
WHERE fault IS NOT NULL
