-- uses: arrivals, calendar
WITH visits AS (
    SELECT
        arrival_state, arrival_date, nullif(departure_date, '1960-01-01') AS left_on, count(*) AS n
    FROM arrivals
    WHERE arrival_state IS NOT NULL AND arrival_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    arrival_state,
    date,
    sum(if(date BETWEEN arrival_date AND left_on, n, 0))::BIGINT AS n_present,
    sum(if(date >= arrival_date AND left_on IS NULL, n, 0))::BIGINT AS n_open
FROM visits JOIN calendar ON year = 2016
GROUP BY arrival_state, date
