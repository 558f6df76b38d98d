-- uses: current_entries
SELECT race_id, driver_name, circuit, count(*) OVER everyone AS circuit_results,
    avg(abs(qualifying_position - position)) OVER everyone AS circuit_avg_swing,
    count(*) OVER own AS driver_visits, avg(position) OVER own AS driver_avg_finish
FROM current_entries
WHERE circuit IS NOT NULL
WINDOW
    everyone AS (
        PARTITION BY circuit ORDER BY race_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    own AS (
        PARTITION BY circuit, driver_name ORDER BY race_id
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
