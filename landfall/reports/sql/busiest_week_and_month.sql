-- uses: arrival_periods
SELECT *, n_arrivals / sum(n_arrivals) OVER (PARTITION BY period) AS share
FROM (SELECT period, period_start, count(*) AS n_arrivals FROM arrival_periods GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY period ORDER BY n_arrivals DESC, period_start) = 1
