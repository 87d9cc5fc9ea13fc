-- uses: port_state_race_mix, state_demographics
WITH mix AS (
    SELECT m.*
    FROM port_state_race_mix m JOIN state_demographics USING (state_code)
    WHERE total_population > 0
), shares AS (
    SELECT entry_port, race, coalesce(port_share, 0) AS x, coalesce(race_share, 0) AS y
    FROM (SELECT DISTINCT entry_port FROM mix)
    CROSS JOIN (SELECT DISTINCT race FROM mix)
    CROSS JOIN (SELECT DISTINCT state_code FROM mix)
    LEFT JOIN (
        SELECT DISTINCT entry_port, state_code, port_share FROM mix
    ) USING (entry_port, state_code)
    LEFT JOIN (SELECT DISTINCT race, state_code, race_share FROM mix) USING (race, state_code)
)
SELECT
    entry_port,
    race,
    count(*)::INTEGER AS n_states,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM shares
GROUP BY entry_port, race
