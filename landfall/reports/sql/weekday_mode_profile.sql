-- uses: arrivals, calendar
SELECT
    entry_port,
    weekday,
    count(*) FILTER (transportation = 1) AS n_air,
    count(*) FILTER (transportation = 2) AS n_sea,
    count(*) FILTER (transportation = 3) AS n_land,
    count(*) - n_air - n_sea - n_land AS n_other
FROM arrivals LEFT JOIN calendar ON arrival_date = date
GROUP BY entry_port, weekday
