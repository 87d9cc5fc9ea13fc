-- The whole text is cut into quotes, comments and single characters; comments keep only their
-- line breaks.
WITH document AS (
    SELECT regexp_extract_all(
        string_agg(line_text, chr(10) ORDER BY line_no),
        '(?s)''[^''\n]*''?|/\*.*?(?:\*/|$)|.'
    ) AS tokens
    FROM label_lines
), code AS (
    SELECT string_split(
        array_to_string([if(t LIKE '/*%', regexp_replace(t, '[^\n]', '', 'g'), t) FOR t IN tokens], ''),
        chr(10)
    ) AS texts
    FROM document
), lines AS (
    SELECT
        n,
        regexp_extract(
            text,
            '^[ \t\r]*([0-9]+|''(?:[^'']|'''')*'')[ \t\r]*=[ \t\r]*(''(?:[^'']|'''')*'')[ \t\r]*(?:;|$)',
            ['key', 'label']
        ) AS entry,
        CASE WHEN contains(regexp_replace(text, '''[^'']*''?', '', 'g'), ';') THEN ''
            ELSE nullif(regexp_extract(text, '^[ \t\r]*value[ \t\r]+\$?(\w+)[ \t\r]*$', 1), '')
        END AS change
    FROM (SELECT unnest(texts) AS text, generate_subscripts(texts, 1) AS n FROM code)
), entries AS (
    SELECT
        n,
        lag(change IGNORE NULLS) OVER (ORDER BY n) AS domain,
        entry.key <> '' AS is_entry,
        trim(if(entry.key LIKE '''%', replace(entry.key[2:-2], '''''', ''''), entry.key), ' ')
            AS code,
        trim(replace(entry.label[2:-2], '''''', ''''), ' ') AS label
    FROM lines
)
SELECT
    domain,
    code,
    label,
    CASE WHEN label LIKE 'INVALID%' THEN 'invalid'
        WHEN label LIKE 'Collapsed%' THEN 'collapsed'
        WHEN label LIKE 'No Country Code%' OR label LIKE 'No PORT Code%' THEN 'no_code'
        ELSE 'valid' END AS status
FROM entries
WHERE is_entry AND domain <> ''
QUALIFY n = min(n) OVER (PARTITION BY domain, code)
