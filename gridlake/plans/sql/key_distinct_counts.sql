-- uses: master
SELECT 'race_id' AS column_name, count(DISTINCT race_id) AS n_distinct FROM master
UNION ALL
SELECT 'driver_name', count(DISTINCT driver_name) FROM master
