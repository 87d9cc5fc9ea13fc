-- uses: arrival_periods, port_labels
SELECT
    entry_port, period, label AS port_name, period_start, n_arrivals, share,
    (rank() OVER (PARTITION BY period ORDER BY n_arrivals DESC))::INTEGER AS peak_rank
FROM (
    SELECT *, n_arrivals / sum(n_arrivals) OVER (PARTITION BY entry_port, period) AS share
    FROM (SELECT *, count(*) AS n_arrivals FROM arrival_periods GROUP BY ALL)
    WHERE entry_port IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entry_port, period ORDER BY n_arrivals DESC, period_start
    ) = 1
)
LEFT JOIN port_labels ON code = entry_port
