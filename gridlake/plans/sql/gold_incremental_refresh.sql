-- uses: master
WITH first_build AS (
    SELECT r.race_id, count(*) AS n
    FROM race_results r
    LEFT JOIN (FROM qualifying_results WHERE published_at < '2024-07-01') q
        ON r.race_id = q.race_id AND r.driver_name IS NOT DISTINCT FROM q.driver_name
    LEFT JOIN driver_standings d ON r.race_id = d.race_round AND r.driver_name = d.driver_name
    LEFT JOIN constructor_standings t ON r.race_id = t.race_round AND r.team = t.constructor
    LEFT JOIN historical_drivers h ON r.driver_name = h.driver_name
    WHERE r.position IS NOT NULL AND r.published_at < '2024-07-01'
    GROUP BY r.race_id
), later AS (
    SELECT race_id FROM race_results WHERE published_at >= '2024-07-01'
    UNION SELECT race_id FROM qualifying_results WHERE published_at >= '2024-07-01'
)
SELECT race_id, race_id IN (FROM later) AS touched, coalesce(max(n), 0) AS rows_before,
    count(*) AS n_rows, count(qualifying_position) AS n_qualified,
    sum(is_podium)::BIGINT AS n_podiums, coalesce(sum(points), 0)::BIGINT AS sum_points
FROM master
LEFT JOIN first_build USING (race_id)
GROUP BY race_id
