-- uses: port_labels, state_labels
SELECT
    code AS port_code,
    label,
    status,
    nullif(trim(if(len(parts) > 1, array_to_string(parts[:-2], ','), parts[1]), ' '), '') AS city,
    nullif(trim(if(len(parts) > 1, parts[-1], NULL), ' '), '') AS area,
    CASE WHEN area IN (SELECT code FROM state_labels WHERE code <> '99') THEN area END AS state_code
FROM (
    SELECT
        *,
        CASE WHEN status = 'valid'
            THEN string_split(regexp_replace(label, '\(.*?\)|#[A-Za-z]*', '', 'g'), ',') END
                AS parts
    FROM port_labels
)
