-- uses: current_results, current_qualifying, lap_times
WITH laps AS (
    SELECT q.*, q1.ms AS q1, q2.ms AS q2, q3.ms AS q3, least(q1.ms, q2.ms, q3.ms) AS best
    FROM current_qualifying q
    LEFT JOIN lap_times q1 ON q1.text = q1_time
    LEFT JOIN lap_times q2 ON q2.text = q2_time
    LEFT JOIN lap_times q3 ON q3.text = q3_time
)
SELECT race_id, driver_name,
    CASE WHEN q3 > 0 THEN 3 WHEN q2 > 0 THEN 2 WHEN q1 > 0 THEN 1 ELSE 0 END::BIGINT
        AS last_session,
    q1 - best AS gain_ms,
    100 * (best - min(best) OVER race) / min(best) OVER race AS gap_pct,
    best - (
        SELECT min(mate.best) FROM laps mate
        WHERE mate.race_id = l.race_id AND mate.team = l.team AND mate.driver_name <> l.driver_name
    ) AS teammate_gap_ms,
    qualifying_position - position AS grid_to_finish_delta
FROM laps l
LEFT JOIN current_results USING (race_id, driver_name)
WINDOW race AS (PARTITION BY race_id)
