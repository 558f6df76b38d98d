SELECT race_round, driver_name,
    max(total_points) OVER (PARTITION BY race_round) - total_points AS gap_to_leader,
    lag(race_round) OVER season AS previous_round,
    total_points - lag(total_points) OVER season AS points_gained,
    lag(position) OVER season - position AS places_gained
FROM (SELECT DISTINCT * FROM driver_standings)
JOIN (SELECT race_id, min(championship_id) AS championship FROM race_results GROUP BY race_id)
    ON race_id = race_round
WINDOW season AS (PARTITION BY championship, driver_name ORDER BY race_round)
