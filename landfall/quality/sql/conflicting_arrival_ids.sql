-- uses: arrivals
SELECT immi_id, n_versions, string_agg(name, ',' ORDER BY name) AS differing_columns
FROM (
    UNPIVOT (
        SELECT immi_id, count(*) AS n_versions, count(DISTINCT [COLUMNS(* EXCLUDE (immi_id))])
        FROM arrivals
        GROUP BY immi_id
    ) ON COLUMNS(* EXCLUDE (immi_id, n_versions))
)
WHERE immi_id IS NOT NULL AND value > 1
GROUP BY ALL
