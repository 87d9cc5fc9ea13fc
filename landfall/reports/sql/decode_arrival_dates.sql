-- uses: extract_rows
SELECT
    immi_id,
    arrival_date,
    if(departed, departure_date, NULL) AS departure_date,
    filed_date,
    admitted_until,
    if(departed, departure_date - arrival_date, NULL)::INTEGER AS stay_days
FROM extract_rows
