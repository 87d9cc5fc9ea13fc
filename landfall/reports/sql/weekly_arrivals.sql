-- uses: arrivals, calendar
SELECT week, count(*) AS "count"
FROM arrivals LEFT JOIN calendar ON arrival_date = date GROUP BY week
