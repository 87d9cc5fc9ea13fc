-- uses: arrivals
SELECT * FROM arrivals ORDER BY ALL LIMIT 5
