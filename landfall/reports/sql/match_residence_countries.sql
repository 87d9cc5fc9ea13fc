-- uses: arrivals, country, country_labels
SELECT
    code,
    label,
    min(country_code) AS country_code,
    count(DISTINCT country_code)::INTEGER AS n_codes,
    (SELECT count(*) FROM arrivals WHERE residency::VARCHAR = code) AS n_arrivals
FROM country_labels
LEFT JOIN country ON lower(trim(label, ' ')) = lower(trim(country_name, ' '))
WHERE status = 'valid'
GROUP BY code, label
