-- uses: arrivals, race_shares
SELECT entry_port, state_code, race, n_arrivals, port_share, race_share
FROM (
    SELECT *, n_arrivals / sum(n_arrivals) OVER (PARTITION BY state_code) AS port_share
    FROM (
        SELECT entry_port, arrival_state AS state_code, count(*) AS n_arrivals FROM arrivals GROUP BY ALL
    )
    WHERE entry_port IS NOT NULL
)
JOIN race_shares USING (state_code)
