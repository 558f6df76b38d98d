-- uses: current_results, championship_standings
WITH teams AS (
    SELECT DISTINCT t.*, championship_id
    FROM constructor_standings t
    JOIN (SELECT DISTINCT race_id, championship_id FROM race_results) ON race_id = race_round
)
SELECT r.race_id, r.driver_name,
    d.race_round AS driver_round, d.position AS driver_rank, d.total_points AS driver_points,
    t.race_round AS team_round, t.position AS team_rank, t.total_points AS team_points
FROM current_results r
ASOF LEFT JOIN championship_standings d
    ON r.championship_id = d.championship_id AND r.driver_name = d.driver_name
    AND r.race_id > d.race_round
ASOF LEFT JOIN teams t
    ON r.championship_id = t.championship_id AND r.team = t.constructor AND r.race_id > t.race_round
