-- uses: arrivals
SELECT *, (sum(approx_arrivals) OVER ())::BIGINT AS n_total
FROM (
    SELECT residency, entry_port, arrival_state, count(*) AS approx_arrivals FROM arrivals GROUP BY ALL
)
WHERE residency IS NOT NULL AND entry_port IS NOT NULL AND arrival_state IS NOT NULL
QUALIFY 500 * approx_arrivals >= n_total
