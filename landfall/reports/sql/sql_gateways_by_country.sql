-- uses: arrivals, parse_label_dictionary, split_port_labels, build_city_dimension
SELECT
    residency,
    (
        SELECT label FROM parse_label_dictionary
        WHERE domain = 'country' AND code = residency::VARCHAR
    ) AS residence_name,
    rank,
    entry_port,
    p.label AS port_name,
    lower(c.city_name) AS city,
    c.state_code,
    c.total_population,
    g.n_arrivals,
    share
FROM (
    SELECT
        residency,
        entry_port,
        count(*) AS n_arrivals,
        count(*) / sum(count(*)) OVER (PARTITION BY residency) AS share,
        row_number() OVER (PARTITION BY residency ORDER BY count(*) DESC, entry_port)::INTEGER AS rank
    FROM arrivals
    WHERE residency IS NOT NULL AND entry_port IS NOT NULL
    GROUP BY residency, entry_port
) g
LEFT JOIN split_port_labels p ON p.port_code = entry_port
LEFT JOIN build_city_dimension c
    ON c.state_code = p.state_code AND lower(c.city_name) = lower(p.city)
WHERE rank <= 3
