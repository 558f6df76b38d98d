-- uses: master
SELECT 'position' AS column_name, min(position) AS min_value, max(position) AS max_value FROM master
UNION ALL
SELECT 'qualifying_position', min(qualifying_position), max(qualifying_position) FROM master
