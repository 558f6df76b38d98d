-- uses: current_results
WITH races AS (
    SELECT race_id, min(championship_id) AS championship FROM current_results GROUP BY race_id
), compared AS (
    SELECT s.race_round, s.driver_name,
        unnest(['total_points', 'wins', 'podiums', 'races_completed']) AS measure,
        unnest([s.total_points, s.wins, s.podiums, s.races_completed]) AS published,
        unnest([coalesce(sum(r.points), 0)::BIGINT, count(*) FILTER (r.position = 1),
            count(*) FILTER (r.position <= 3), count(r.race_id)]) AS recounted
    FROM (SELECT DISTINCT * FROM driver_standings) s
    JOIN races ON races.race_id = s.race_round
    LEFT JOIN (FROM current_results JOIN races USING (race_id)) r
        ON r.driver_name = s.driver_name AND r.championship = races.championship
        AND r.race_id <= s.race_round
    GROUP BY s.race_round, s.driver_name, s.total_points, s.wins, s.podiums, s.races_completed
)
SELECT * FROM compared WHERE published IS DISTINCT FROM recounted
