-- uses: calendar_traffic
SELECT
    *,
    n_arrivals / n_days AS arrivals_per_day,
    n_arrivals / sum(n_arrivals) OVER whole_month AS share,
    (rank() OVER (whole_month ORDER BY n_arrivals DESC))::INTEGER AS rank
FROM (
    SELECT year, month, week, count(*)::INTEGER AS n_days, sum(n_arrivals)::BIGINT AS n_arrivals
    FROM calendar_traffic
    GROUP BY ALL
)
WINDOW whole_month AS (PARTITION BY year, month)
QUALIFY sum(n_arrivals) OVER whole_month > 0
