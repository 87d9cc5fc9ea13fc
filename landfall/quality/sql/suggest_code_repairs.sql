-- uses: orphan_codes, parse_label_dictionary
SELECT column_name, o.code, min(l.code) AS suggested_code, min(label) AS label, n_arrivals
FROM orphan_codes o
JOIN parse_label_dictionary l
    ON domain = MAP {
        'residency': 'country', 'entry_port': 'port', 'transportation': 'mode',
        'arrival_state': 'state'
    }[column_name]
    AND ltrim(lower(trim(o.code, ' ')), '0') = ltrim(lower(trim(l.code, ' ')), '0')
GROUP BY column_name, o.code, n_arrivals
HAVING count(*) = 1
