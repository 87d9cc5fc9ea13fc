-- uses: arrivals, calendar
WITH daily AS (
    SELECT entry_port AS port, arrival_date, count(*) AS n FROM arrivals GROUP BY ALL
)
SELECT
    entry_port,
    date,
    sum(if(arrival_date = date, n, 0))::BIGINT AS n_arrivals,
    sum(if(arrival_date BETWEEN date - 6 AND date, n, 0)) / 7 AS mean_7d,
    sum(if(arrival_date BETWEEN '2016-01-01' AND date, n, 0))::BIGINT AS year_to_date
FROM (SELECT DISTINCT entry_port, year(arrival_date) AS year FROM arrivals)
JOIN calendar USING (year)
JOIN daily ON port = entry_port
WHERE year = 2016
GROUP BY entry_port, date
