-- uses: extract_rows
WITH RECURSIVE numbers AS (
    SELECT immi_id, 'admission ' || admission_no AS number FROM extract_rows WHERE admission_no > 0
    UNION SELECT immi_id, 'personal ' || insnum FROM extract_rows WHERE insnum <> ''
), links AS (
    SELECT DISTINCT a.immi_id AS here, b.immi_id AS there
    FROM numbers a JOIN numbers b USING (number)
), reached AS (
    SELECT immi_id AS origin, immi_id FROM extract_rows WHERE immi_id IS NOT NULL
    UNION SELECT origin, there FROM reached JOIN links ON here = immi_id WHERE there > origin
)
SELECT *, count(*) OVER (PARTITION BY traveller_id) AS n_records
FROM (SELECT immi_id, min(origin) AS traveller_id FROM reached GROUP BY immi_id)
