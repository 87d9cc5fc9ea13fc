-- uses: arrivals, calendar
SELECT
    isoyear(date)::INTEGER AS iso_year,
    week,
    date_trunc('week', date)::DATE AS week_start,
    count(*) AS n_arrivals,
    count(DISTINCT arrival_date)::INTEGER AS n_days
FROM arrivals LEFT JOIN calendar ON arrival_date = date
GROUP BY ALL
