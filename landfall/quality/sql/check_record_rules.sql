-- uses: extract_rows
SELECT
    file_year,
    file_month,
    verdict.key AS rule,
    count(verdict.value) AS n_checked,
    count(*) FILTER (NOT verdict.value) AS n_broken,
    n_broken / nullif(n_checked, 0) AS broken_share
FROM (
    SELECT file_year, file_month, unnest(map_entries(MAP {
        'age_is_possible': age >= 0 AND age < 120,
        'age_fits_birth_year': year(arrival_date) - birth_year - age IN (0, 1),
        'departs_after_arrival': if(departed, departure_date >= arrival_date, NULL),
        'filed_after_arrival': filed_date >= arrival_date,
        'deadline_after_arrival': admitted_until >= arrival_date,
        'match_flag_fits_departure': coalesce(matflag = 'M', false) = departed,
        'flight_has_airline': if(transportation = 1, airline IS NOT NULL, NULL)
    })) AS verdict
    FROM extract_rows
)
GROUP BY file_year, file_month, rule
