-- uses: silver_standings
SELECT r.*, r.race_id AS race_round, d.* EXCLUDE (race_round, driver_name) RENAME (
    position AS position_driver_standings, team AS team_driver_standings)
FROM race_results r
LEFT JOIN silver_standings d ON r.race_id = d.race_round AND r.driver_name = d.driver_name
