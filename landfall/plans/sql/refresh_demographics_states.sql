-- The table without its surrogate id.
-- uses: demographics_editions
SELECT * EXCLUDE (edition)
FROM demographics_editions
QUALIFY edition = 'new' OR NOT bool_or(edition = 'new') OVER (PARTITION BY state_code)
