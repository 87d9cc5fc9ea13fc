-- uses: extract_rows
SELECT
    residency,
    visa_type,
    count(*) AS n_due,
    count(*) FILTER (NOT departed) AS n_no_departure,
    count(*) FILTER (departed AND departure_date > admitted_until) AS n_left_late,
    (n_no_departure + n_left_late) / n_due AS overstay_rate
FROM (SELECT DISTINCT * FROM (SELECT unnest(arrival), admitted_until, departed FROM extract_rows))
WHERE admitted_until < '2016-12-31'
GROUP BY residency, visa_type
