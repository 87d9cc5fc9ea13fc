-- uses: extract_rows, country_labels
WITH pairs AS (
    SELECT
        residency, TRY_CAST(floor(i94cit) AS INTEGER) AS citizenship, count(DISTINCT arrival) AS n
    FROM extract_rows
    WHERE residency IS NOT NULL AND citizenship IS NOT NULL
    GROUP BY ALL
), countries AS (
    SELECT
        residency,
        sum(n)::BIGINT AS n_arrivals,
        sum(if(citizenship <> residency, n, 0))::BIGINT AS n_other_citizens,
        first(citizenship ORDER BY n DESC, citizenship) FILTER (citizenship <> residency) AS top
    FROM pairs
    GROUP BY residency
)
SELECT
    residency, home.label AS residence_name, n_arrivals, n_other_citizens,
    n_other_citizens / n_arrivals AS other_share,
    top AS top_citizenship, other.label AS top_citizenship_name
FROM countries
LEFT JOIN country_labels home ON home.code = residency::VARCHAR
LEFT JOIN country_labels other ON other.code = top::VARCHAR
