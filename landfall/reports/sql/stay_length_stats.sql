-- uses: stays
SELECT
    * EXCLUDE (known),
    known[(n_stays + 1) // 2] AS median_days,
    known[(9 * n_stays + 9) // 10] AS p90_days,
    known[n_stays] AS max_days
FROM (
    SELECT
        residency, travel_purpose, count(*) AS n_arrivals, count(stay) AS n_stays,
        avg(stay) AS mean_days, list(stay ORDER BY stay) AS known
    FROM stays
    GROUP BY ALL
)
