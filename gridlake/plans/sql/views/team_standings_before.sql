SELECT s.* REPLACE (e.race_id AS race_round)
FROM (
    SELECT race_id, team, min(championship_id) AS championship_id
    FROM race_results GROUP BY ALL) e
JOIN (SELECT DISTINCT race_id, championship_id FROM race_results) earlier
    ON earlier.championship_id = e.championship_id AND earlier.race_id < e.race_id
JOIN main.constructor_standings s ON s.race_round = earlier.race_id AND s.constructor = e.team
QUALIFY row_number() OVER (PARTITION BY e.race_id, e.team ORDER BY s.race_round DESC) = 1
