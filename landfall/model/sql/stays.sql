-- uses: arrivals
SELECT
    *,
    CASE WHEN departure_date <> DATE '1960-01-01' AND departure_date >= arrival_date
        THEN (departure_date - arrival_date)::INTEGER END AS stay
FROM arrivals
