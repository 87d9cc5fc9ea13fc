-- uses: arrivals
SELECT
    entry_port,
    (row_number() OVER (
        PARTITION BY entry_port ORDER BY n_arrivals DESC, airline, flight_number
    ))::INTEGER AS rank,
    * EXCLUDE (entry_port)
FROM (
    SELECT
        entry_port, airline, flight_number,
        count(*) AS n_arrivals,
        count(DISTINCT arrival_date)::INTEGER AS n_days,
        list_max(map_values(histogram(arrival_date)))::BIGINT AS peak_day_arrivals
    FROM arrivals
    WHERE transportation = 1 AND entry_port IS NOT NULL AND airline IS NOT NULL
        AND flight_number IS NOT NULL AND arrival_date IS NOT NULL
    GROUP BY entry_port, airline, flight_number
)
QUALIFY rank <= 3
