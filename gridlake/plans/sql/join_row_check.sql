WITH with_qualifying AS (
    SELECT r.* FROM race_results r
    LEFT JOIN qualifying_results q
        ON r.race_id = q.race_id AND r.driver_name IS NOT DISTINCT FROM q.driver_name
), with_circuits AS (
    SELECT r.* FROM with_qualifying r LEFT JOIN circuits_metadata ON circuit = circuit_name
), with_drivers AS (
    SELECT r.* FROM with_circuits r
    LEFT JOIN driver_standings d ON race_id = race_round AND r.driver_name = d.driver_name
), with_teams AS (
    SELECT r.* FROM with_drivers r
    LEFT JOIN constructor_standings ON race_id = race_round AND team = constructor
), with_careers AS (
    SELECT r.* FROM with_teams r LEFT JOIN historical_drivers USING (driver_name)
), steps (step_no, step, n_rows, n_columns) AS (
    SELECT 0::BIGINT, 'race_results', count(*), 16::BIGINT FROM race_results
    UNION ALL SELECT 1, 'qualifying_results', count(*), 28 FROM with_qualifying
    UNION ALL SELECT 2, 'circuits_metadata', count(*), 42 FROM with_circuits
    UNION ALL SELECT 3, 'driver_standings', count(*), 54 FROM with_drivers
    UNION ALL SELECT 4, 'constructor_standings', count(*), 66 FROM with_teams
    UNION ALL SELECT 5, 'historical_drivers', count(*), 81 FROM with_careers
    UNION ALL SELECT 6, 'master_table', count(position), 82 FROM with_careers
)
SELECT *, coalesce(n_rows - lag(n_rows) OVER (ORDER BY step_no), 0) AS row_change,
    n_rows = first(n_rows) OVER (ORDER BY step_no) AS ok
FROM steps
