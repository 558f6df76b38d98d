-- uses: master
WITH keys (table_name, race, name) AS (
    SELECT 'master_table', race_id, driver_name FROM master
    UNION ALL SELECT 'race_results', race_id, driver_name FROM race_results
    UNION ALL SELECT 'qualifying_results', race_id, driver_name FROM qualifying_results
    UNION ALL SELECT 'driver_standings', race_round, driver_name FROM driver_standings
    UNION ALL SELECT 'constructor_standings', race_round, constructor FROM constructor_standings
    UNION ALL SELECT 'circuits_metadata', 0, circuit_name FROM circuits_metadata
    UNION ALL SELECT 'historical_drivers', 0, driver_name FROM historical_drivers
)
SELECT table_name, rows_per_key, count(*) AS n_keys
FROM (SELECT *, count(*) AS rows_per_key FROM keys WHERE name IS NOT NULL GROUP BY ALL)
GROUP BY ALL
