SELECT 'race_results' AS dataset, column_name, column_type FROM (DESCRIBE race_results)
UNION ALL SELECT 'qualifying_results', column_name, column_type FROM (DESCRIBE qualifying_results)
UNION ALL SELECT 'driver_standings', column_name, column_type FROM (DESCRIBE driver_standings)
UNION ALL SELECT 'constructor_standings', column_name, column_type
    FROM (DESCRIBE constructor_standings)
UNION ALL SELECT 'circuits_metadata', column_name, column_type FROM (DESCRIBE circuits_metadata)
UNION ALL SELECT 'historical_drivers', column_name, column_type FROM (DESCRIBE historical_drivers)
