-- uses: arrivals, state_demographics
WITH states AS (
    SELECT state_code, total_population, foreign_born_share AS a, mean_city_age AS b
    FROM state_demographics
    WHERE total_population > 0 AND mean_city_age IS NOT NULL AND state_code <> 'NA'
), visits AS (
    SELECT residency, state_code, count(*) AS n
    FROM arrivals JOIN states ON state_code = arrival_state
    WHERE residency IS NOT NULL
    GROUP BY ALL
), points AS (
    SELECT *, 1000 * coalesce(n, 0) / total_population AS y
    FROM (SELECT DISTINCT residency FROM visits)
    CROSS JOIN states
    LEFT JOIN visits USING (residency, state_code)
), moments AS (
    SELECT
        residency, sum(n)::BIGINT AS n_arrivals, avg(a) AS ma, avg(b) AS mb, avg(y) AS my,
        var_pop(a) AS aa, var_pop(b) AS bb, covar_pop(a, b) AS ab, covar_pop(a, y) AS ay,
        covar_pop(b, y) AS yb, CASE WHEN min(y) < max(y) THEN var_pop(y) END AS yy,
        CASE WHEN aa * bb - ab * ab > 1e-12 * aa * bb THEN aa * bb - ab * ab END AS det
    FROM points
    GROUP BY residency
), fits AS (
    SELECT *, (bb * ay - ab * yb) / det AS ca, (aa * yb - ab * ay) / det AS cb FROM moments
)
SELECT
    residency, n_arrivals, my - ca * ma - cb * mb AS intercept, ca AS coef_foreign_born,
    cb AS coef_age, (ca * ay + cb * yb) / yy AS r_squared
FROM fits
