WITH teams AS (
    FROM (SELECT DISTINCT * FROM constructor_standings)
    UNPIVOT (published FOR measure IN (
        total_points, wins, podiums, pole_positions, fastest_laps, dnfs, races_entered))
), drivers AS (
    FROM (
        SELECT DISTINCT * RENAME (team AS constructor, races_completed AS races_entered)
        FROM driver_standings)
    UNPIVOT INCLUDE NULLS (own FOR measure IN (
        total_points, wins, podiums, pole_positions, fastest_laps, dnfs, races_entered))
)
SELECT race_round, constructor, measure, published, sum(own)::BIGINT AS drivers_sum,
    count(*) AS n_drivers
FROM teams
JOIN drivers USING (race_round, constructor, measure)
GROUP BY race_round, constructor, measure, published
HAVING count(own) = count(*) AND published <> drivers_sum
