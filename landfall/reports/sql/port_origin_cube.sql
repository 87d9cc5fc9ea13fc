-- uses: arrivals, country_labels, port_labels
SELECT
    level, entry_port, residency, p.label AS port_name, c.label AS residence_name, n_arrivals,
    n_states
FROM (
    SELECT
        ['port_origin', 'port', 'origin', 'all'][grouping(entry_port, residency) + 1] AS level,
        entry_port,
        residency,
        count(*) AS n_arrivals,
        count(DISTINCT arrival_state) AS n_states
    FROM arrivals
    GROUP BY CUBE (entry_port, residency)
)
LEFT JOIN port_labels p ON p.code = entry_port
LEFT JOIN country_labels c ON c.code = residency::VARCHAR
WHERE n_arrivals > 0
