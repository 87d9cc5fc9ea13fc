-- uses: arrivals, country_labels, port_labels, state_labels
SELECT
    immi_id,
    residency,
    (SELECT label FROM country_labels WHERE code = residency::VARCHAR) AS residence_name,
    entry_port,
    (SELECT label FROM port_labels WHERE code = entry_port) AS port_name,
    (
        SELECT label
        FROM parse_label_dictionary WHERE domain = 'mode' AND code = transportation::VARCHAR
    ) AS mode_name,
    arrival_state,
    coalesce(
        (SELECT label FROM state_labels WHERE code = arrival_state),
        (SELECT label FROM state_labels WHERE code = '99')
    ) AS state_name,
    CASE travel_purpose WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END
        AS purpose_name
FROM arrivals
