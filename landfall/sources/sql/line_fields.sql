-- The twelve fields of each good line of the airport and city files.
SELECT separator, file_name, [
    nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(line || separator, pattern, 1)
] AS fields
FROM (
    SELECT
        *,
        if(ends_with(line_text, chr(13)), line_text[:-2], line_text) AS line,
        '("(?:[^"]|"")*"|[^"' || separator || ']*)' || separator AS pattern
    FROM (
        SELECT ',' AS separator, * FROM airport_lines
        UNION ALL SELECT ';', * FROM demographics_lines
    )
)
WHERE line_no <> 1 AND if(
    separator = ',',
    regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){12}'),
    regexp_full_match(line || ';', '(("([^"]|"")*"|[^";]*);){12}')
)
