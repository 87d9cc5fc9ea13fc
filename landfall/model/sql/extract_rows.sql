-- uses: converted_rows
SELECT * FROM converted_rows WHERE feed_seq IS NULL
