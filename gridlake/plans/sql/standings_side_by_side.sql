-- uses: silver_standings
SELECT
    d.* RENAME (
        position AS position_driver, total_points AS total_points_driver, wins AS wins_driver,
        podiums AS podiums_driver, pole_positions AS pole_positions_driver,
        fastest_laps AS fastest_laps_driver, dnfs AS dnfs_driver),
    t.* EXCLUDE (race_round) RENAME (
        position AS position_team, total_points AS total_points_team, wins AS wins_team,
        podiums AS podiums_team, pole_positions AS pole_positions_team,
        fastest_laps AS fastest_laps_team, dnfs AS dnfs_team)
FROM silver_standings d
LEFT JOIN constructor_standings t ON d.race_round = t.race_round AND d.team = t.constructor
