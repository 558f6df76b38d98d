-- uses: master
WITH gaps AS (
    SELECT 'master_table' AS table_name, COLUMNS(*) IS NULL AS "\0" FROM master
    UNION ALL BY NAME
    SELECT 'race_results' AS table_name, COLUMNS(*) IS NULL AS "\0" FROM race_results
    UNION ALL BY NAME
    SELECT 'qualifying_results' AS table_name, COLUMNS(*) IS NULL AS "\0"
    FROM qualifying_without_nan
    UNION ALL BY NAME
    SELECT 'driver_standings' AS table_name, COLUMNS(*) IS NULL AS "\0" FROM silver_standings
    UNION ALL BY NAME
    SELECT 'constructor_standings' AS table_name, COLUMNS(*) IS NULL AS "\0"
    FROM constructor_standings
    UNION ALL BY NAME
    SELECT 'circuits_metadata' AS table_name, COLUMNS(*) IS NULL AS "\0" FROM silver_circuits
    UNION ALL BY NAME
    SELECT 'historical_drivers' AS table_name, COLUMNS(*) IS NULL AS "\0" FROM silver_careers
), counts AS (
    SELECT table_name, column_name, count_if(is_missing)::BIGINT AS n_missing,
        100 * n_missing / count(*) AS missing_pct
    FROM gaps
    UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    GROUP BY table_name, column_name
)
SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY n_missing DESC, column_name) AS place
FROM counts
WHERE n_missing > 0
