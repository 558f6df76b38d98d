-- uses: current_results, lap_times
WITH best AS (
    SELECT circuit, race_id, driver_name, ms AS lap_ms
    FROM current_results
    JOIN lap_times ON text = fastest_lap_time
    WHERE circuit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY circuit, race_id ORDER BY ms, driver_name) = 1
), compared AS (
    SELECT *, least(
        (SELECT min(lap_ms) FROM best e WHERE e.circuit = b.circuit AND e.race_id < b.race_id),
        (SELECT min(ms) FROM circuits_metadata JOIN lap_times ON text = lap_record
            WHERE circuit_name = b.circuit)) AS previous_ms
    FROM best b
)
SELECT * FROM compared WHERE previous_ms IS NULL OR lap_ms < previous_ms
