-- uses: converted_rows
SELECT DISTINCT * FROM converted_rows WHERE feed_seq IS NOT NULL
