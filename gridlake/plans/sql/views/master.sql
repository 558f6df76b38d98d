-- uses: silver_qualifying, silver_circuits, silver_standings, silver_careers
SELECT
    r.* RENAME (country AS country_x),
    q.* EXCLUDE (race_id, driver_name) RENAME (
        circuit AS circuit_qual, team AS team_qual, car_number AS car_number_qual,
        published_at AS published_at_qual),
    c.* RENAME (country AS country_y),
    r.race_id AS race_round,
    d.* EXCLUDE (race_round, driver_name) RENAME (
        position AS position_driver_standings, team AS team_driver_standings),
    t.* EXCLUDE (race_round) RENAME (
        position AS position_constructor, total_points AS total_points_constructor,
        wins AS wins_constructor, podiums AS podiums_constructor,
        pole_positions AS pole_positions_constructor, fastest_laps AS fastest_laps_constructor,
        dnfs AS dnfs_constructor),
    h.* EXCLUDE (driver_name) RENAME (
        nationality AS nationality_career, pole_positions AS pole_positions_career,
        podiums AS podiums_career, fastest_laps AS fastest_laps_career),
    (r.position <= 3)::BIGINT AS is_podium
FROM race_results r
LEFT JOIN silver_qualifying q
    ON r.race_id = q.race_id AND r.driver_name IS NOT DISTINCT FROM q.driver_name
LEFT JOIN silver_circuits c ON r.circuit IS NOT DISTINCT FROM c.circuit_name
LEFT JOIN silver_standings d ON r.race_id = d.race_round AND r.driver_name = d.driver_name
LEFT JOIN constructor_standings t ON r.race_id = t.race_round AND r.team = t.constructor
LEFT JOIN silver_careers h ON r.driver_name IS NOT DISTINCT FROM h.driver_name
WHERE r.position IS NOT NULL
