-- uses: extract_rows
SELECT DISTINCT * FROM (SELECT unnest(arrival) FROM extract_rows)
