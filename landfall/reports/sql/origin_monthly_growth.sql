-- uses: arrivals, calendar
WITH months AS (
    SELECT residency, date_trunc('month', date)::DATE AS month_start, count(*) AS n_arrivals
    FROM arrivals JOIN calendar ON arrival_date = date
    WHERE residency IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.*,
    m.n_arrivals / sum(m.n_arrivals) OVER (PARTITION BY m.month_start) AS share,
    coalesce(p.n_arrivals, 0) AS n_previous,
    (m.n_arrivals - p.n_arrivals) / p.n_arrivals AS growth
FROM months m
LEFT JOIN months p ON p.residency = m.residency AND p.month_start + INTERVAL 1 MONTH = m.month_start
