-- uses: arrivals, country_labels
SELECT
    residency,
    label AS residence_name,
    n_arrivals,
    n_arrivals / sum(n_arrivals) OVER () AS share,
    (row_number() OVER ranking)::INTEGER AS rank,
    sum(n_arrivals) OVER ranking / sum(n_arrivals) OVER () AS cumulative_share
FROM (
    SELECT residency, count(*) AS n_arrivals FROM arrivals WHERE residency IS NOT NULL GROUP BY ALL
)
LEFT JOIN country_labels ON code = residency::VARCHAR
WINDOW ranking AS (ORDER BY n_arrivals DESC, residency)
