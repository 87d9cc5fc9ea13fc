-- uses: airport_editions
SELECT * EXCLUDE (edition) FROM airport_editions WHERE edition = 'old'
