-- uses: extract_rows
WITH converted AS (
    SELECT
        date_trunc('month', arrival_date)::DATE AS month_start, count(*) AS n_raw,
        count(DISTINCT arrival) AS n_loaded, count(DISTINCT immi_id) AS n_ids
    FROM extract_rows
    GROUP BY ALL
), unconverted AS (
    SELECT date_trunc('month', arrival_date)::DATE AS month, count(*) AS n_distinct
    FROM (SELECT DISTINCT * FROM arrivals_raw) r
    LEFT JOIN (SELECT DISTINCT arrdate, arrival_date FROM extract_rows) USING (arrdate)
    GROUP BY ALL
)
SELECT
    month_start, n_raw, n_raw - n_distinct AS n_exact_repeats, n_distinct - n_loaded AS n_merged,
    n_loaded, n_ids
FROM converted JOIN unconverted ON month_start IS NOT DISTINCT FROM month
