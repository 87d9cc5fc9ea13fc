-- uses: airport
WITH located AS (
    SELECT airport_id, airport_type, coordinate_x AS lon, coordinate_y AS lat
    FROM airport
    WHERE airport_id IS NOT NULL AND abs(coordinate_x) <= 180 AND abs(coordinate_y) <= 90
)
SELECT
    a.airport_id,
    h.airport_id AS hub_id,
    CASE WHEN hub_id IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(h.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(h.lat)) * pow(sin(radians(h.lon - a.lon) / 2), 2)
    ))) END AS distance_km
FROM located a
LEFT JOIN (SELECT * FROM located WHERE airport_type = 'major_hub') h ON h.airport_id <> a.airport_id
QUALIFY row_number() OVER (PARTITION BY a.airport_id ORDER BY distance_km, hub_id) = 1
