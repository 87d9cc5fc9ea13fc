-- Every coded value of every arrival, with its status.
-- uses: arrivals, parse_label_dictionary
SELECT
    arrival_date,
    column_name,
    code,
    if(code IS NULL, 'missing', coalesce(status, 'unlisted')) AS status
FROM (
    SELECT
        arrival_date,
        unnest(['residency', 'entry_port', 'transportation', 'arrival_state']) AS column_name,
        unnest(['country', 'port', 'mode', 'state']) AS domain,
        unnest([residency::VARCHAR, entry_port, transportation::VARCHAR, arrival_state]) AS code
    FROM arrivals
)
LEFT JOIN parse_label_dictionary USING (domain, code)
