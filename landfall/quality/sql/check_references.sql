-- uses: airport, country, region, demographics, arrivals, calendar
WITH children AS (
    SELECT 'arrivals.arrival_date' AS name, arrival_date::VARCHAR AS value FROM arrivals
    UNION ALL
    SELECT 'arrivals.departure_date', nullif(departure_date, DATE '1960-01-01')::VARCHAR
    FROM arrivals
    UNION ALL SELECT 'arrivals.arrival_state', arrival_state FROM arrivals
    UNION ALL SELECT 'demographics.state_code', state_code FROM demographics
    UNION ALL SELECT 'airport.region', region FROM airport
    UNION ALL SELECT 'region.country_code', country_code FROM region
), parents AS (
    SELECT name, value, count(*) AS n
    FROM (
        SELECT 'calendar.date' AS name, date::VARCHAR AS value FROM calendar
        UNION ALL SELECT 'region.state_code', state_code FROM region
        UNION ALL SELECT 'region.country_state', country_state FROM region
        UNION ALL SELECT 'country.country_code', country_code FROM country
    )
    GROUP BY ALL
)
SELECT
    child,
    parent,
    count(c.name) AS n_rows,
    count(c.name) - count(c.value) AS n_null,
    count(c.value) - count(p.n) AS n_orphans,
    count(*) FILTER (p.n > 1) AS n_ambiguous
FROM (
    VALUES ('arrivals.arrival_date', 'calendar.date'),
        ('arrivals.departure_date', 'calendar.date'),
        ('arrivals.arrival_state', 'region.state_code'),
        ('demographics.state_code', 'region.state_code'),
        ('airport.region', 'region.country_state'),
        ('region.country_code', 'country.country_code')
) AS links(child, parent)
LEFT JOIN children c ON c.name = child
LEFT JOIN parents p ON p.name = parent AND p.value = c.value
GROUP BY child, parent
