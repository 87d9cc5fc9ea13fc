-- The table without its surrogate id.
-- uses: demographics_editions
SELECT * EXCLUDE (edition) FROM demographics_editions WHERE edition = 'old'
