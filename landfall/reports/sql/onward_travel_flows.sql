-- uses: arrivals, split_port_labels, state_labels
WITH flows AS (
    SELECT
        state_code AS port_state, coalesce(code, '99') AS destination_state, count(*) AS n_arrivals
    FROM arrivals
    JOIN split_port_labels ON port_code = entry_port
    LEFT JOIN state_labels ON code = arrival_state
    WHERE state_code IS NOT NULL
    GROUP BY ALL
)
SELECT
    f.*,
    f.n_arrivals / sum(f.n_arrivals) OVER (PARTITION BY f.port_state) AS share,
    f.n_arrivals - coalesce(back.n_arrivals, 0) AS net_flow
FROM flows f
LEFT JOIN flows back
    ON back.port_state = f.destination_state AND back.destination_state = f.port_state
