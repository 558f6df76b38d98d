-- uses: master_columns, declared_columns
WITH sizes (table_name, n_rows) AS (
    SELECT 'race_results', count(*) FROM race_results
    UNION ALL SELECT 'qualifying_results', count(*) FROM qualifying_results
    UNION ALL SELECT 'driver_standings', count(*) FROM driver_standings
    UNION ALL SELECT 'constructor_standings', count(*) FROM constructor_standings
    UNION ALL SELECT 'circuits_metadata', count(*) FROM circuits_metadata
    UNION ALL SELECT 'historical_drivers', count(*) FROM historical_drivers
)
SELECT *, (SELECT count(*) FROM declared_columns WHERE dataset = table_name) AS n_columns FROM sizes
UNION ALL
SELECT 'master_table', count(*), (SELECT count(*) FROM master_columns) FROM master
