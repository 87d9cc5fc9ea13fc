-- uses: extract_rows
SELECT
    admission_no,
    len(days)::INTEGER AS n_entries,
    days[1] AS first_entry,
    days[-1] AS last_entry,
    list_min([days[i + 1] - days[i] FOR i IN range(1, len(days))])::INTEGER AS min_gap_days,
    list_max([days[i + 1] - days[i] FOR i IN range(1, len(days))])::INTEGER AS max_gap_days
FROM (
    SELECT admission_no, list_sort(list(DISTINCT arrival_date)) AS days
    FROM extract_rows
    WHERE admission_no > 0 AND arrival_date IS NOT NULL
    GROUP BY admission_no
)
WHERE len(days) > 1
