SELECT unnest(['qualifying_results', 'driver_standings']) AS table_name, true AS is_result,
    race_id, driver_name AS key_name
FROM race_results
UNION ALL SELECT 'constructor_standings', true, race_id, team FROM race_results
UNION ALL SELECT 'historical_drivers', true, NULL, driver_name FROM race_results
UNION ALL SELECT 'circuits_metadata', true, NULL, circuit FROM race_results
UNION ALL SELECT 'qualifying_results', false, race_id, driver_name FROM qualifying_results
UNION ALL SELECT 'driver_standings', false, race_round, driver_name FROM driver_standings
UNION ALL SELECT 'constructor_standings', false, race_round, constructor FROM constructor_standings
UNION ALL SELECT 'historical_drivers', false, NULL, driver_name FROM historical_drivers
UNION ALL SELECT 'circuits_metadata', false, NULL, circuit_name FROM circuits_metadata
