-- uses: arrivals
SELECT
    arrival_state,
    travel_purpose,
    CASE WHEN age BETWEEN 0 AND 119 THEN age // 10 * 10 END AS age_band,
    count(*) FILTER (gender = 'M') AS n_male,
    count(*) FILTER (gender = 'F') AS n_female,
    count(*) - n_male - n_female AS n_other,
    count(*) / sum(count(*)) OVER (PARTITION BY arrival_state, travel_purpose) AS share
FROM arrivals
GROUP BY 1, 2, 3
