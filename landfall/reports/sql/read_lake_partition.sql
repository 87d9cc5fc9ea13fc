-- uses: arrivals
SELECT * FROM arrivals
WHERE residency = (
    SELECT residency FROM arrivals
    WHERE residency IS NOT NULL
    GROUP BY residency
    ORDER BY count(*) DESC, residency
    LIMIT 1
)
