SELECT s.* REPLACE (e.race_id AS race_round)
FROM (
    SELECT race_id, driver_name, min(championship_id) AS championship_id
    FROM race_results GROUP BY ALL) e
JOIN (SELECT DISTINCT race_id, championship_id FROM race_results) earlier
    ON earlier.championship_id = e.championship_id AND earlier.race_id < e.race_id
JOIN main.driver_standings s ON s.race_round = earlier.race_id AND s.driver_name = e.driver_name
QUALIFY row_number() OVER (PARTITION BY e.race_id, e.driver_name ORDER BY s.race_round DESC) = 1
