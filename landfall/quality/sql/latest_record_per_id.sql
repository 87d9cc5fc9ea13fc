-- uses: extract_rows
SELECT unnest(arrival), filed_date
FROM (
    SELECT * FROM extract_rows
    WHERE immi_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY immi_id
        ORDER BY filed_date DESC, departure_date DESC, residency DESC, entry_port DESC,
            arrival_date DESC, transportation DESC, arrival_state DESC, age DESC,
            travel_purpose DESC, birth_year DESC, gender DESC, airline DESC, flight_number DESC,
            visa_type DESC
    ) = 1
)
