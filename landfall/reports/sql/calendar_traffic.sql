-- uses: arrivals, calendar
SELECT
    *,
    (SELECT count(*) FROM arrivals WHERE arrival_date = date) AS n_arrivals,
    (SELECT count(*) FROM arrivals WHERE departure_date = date) AS n_departures
FROM calendar
