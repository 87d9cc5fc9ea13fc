-- uses: arrivals
SELECT
    *,
    CASE WHEN immi_id IS NULL THEN 'null_id'
        WHEN count(*) OVER (PARTITION BY immi_id) > 1 THEN 'repeated_id'
        WHEN (arrival_date BETWEEN '2015-12-01' AND '2022-01-01') IS NOT TRUE
            THEN 'bad_arrival_date'
        WHEN departure_date < arrival_date AND departure_date <> '1960-01-01'
            THEN 'departs_before_arrival'
    END AS reason
FROM arrivals
QUALIFY reason IS NOT NULL
