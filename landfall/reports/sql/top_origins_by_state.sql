-- uses: arrivals, country_labels, state_labels
SELECT
    state_code,
    (row_number() OVER (PARTITION BY state_code ORDER BY n_arrivals DESC, residency))::INTEGER
        AS rank,
    residency,
    label AS residence_name,
    n_arrivals,
    n_arrivals / sum(n_arrivals) OVER (PARTITION BY state_code) AS share
FROM (
    SELECT coalesce(code, '99') AS state_code, residency, count(*) AS n_arrivals
    FROM arrivals LEFT JOIN state_labels ON code = arrival_state
    WHERE residency IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN country_labels ON code = residency::VARCHAR
QUALIFY rank <= 5
