-- uses: arrivals, calendar, country, region, state_demographics
SELECT
    immi_id, residency, entry_port, arrival_state, arrival_date,
    a.year AS arrival_year,
    a.month AS arrival_month,
    a.week AS arrival_week,
    a.weekday AS arrival_weekday,
    d.week AS departure_week,
    (SELECT min(state_name) FROM region r WHERE r.state_code = arrival_state) AS state_name,
    (
        SELECT min(country_name) FROM region r JOIN country USING (country_code)
        WHERE r.state_code = arrival_state
    ) AS country_name,
    total_population AS state_population,
    foreign_born AS state_foreign_born
FROM arrivals
LEFT JOIN calendar a ON a.date = arrival_date
LEFT JOIN calendar d ON d.date = departure_date
LEFT JOIN state_demographics s ON s.state_code = arrival_state
