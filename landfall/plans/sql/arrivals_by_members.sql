-- uses: arrivals, calendar, parse_label_dictionary
SELECT
    c.date,
    residency::VARCHAR AS residence_code,
    entry_port AS port_code,
    coalesce(l.code, '99') AS state_code,
    count(*) AS n_arrivals
FROM arrivals
LEFT JOIN calendar c ON c.date = arrival_date
LEFT JOIN parse_label_dictionary l ON l.domain = 'state' AND l.code = arrival_state
GROUP BY ALL
