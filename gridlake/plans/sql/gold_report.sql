-- uses: master_profile, correlations
WITH figures (section, item, metrics) AS (
    SELECT 'shape', 'master_table', MAP {
        'rows': count(*)::DOUBLE,
        'columns': (SELECT count(*) FROM master_columns),
        'duplicates': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM master))}
    FROM master
    UNION ALL
    SELECT 'missing', column_name, MAP {'percent': 100 * (n_rows - n_non_null) / n_rows}
    FROM master_profile WHERE n_non_null < n_rows
    UNION ALL
    SELECT 'keys', column_name, MAP {'distinct': n_distinct}
    FROM master_profile WHERE column_name IN ('race_id', 'driver_name')
    UNION ALL
    SELECT 'multiplicity', n::VARCHAR, MAP {'pairs': count(*)}
    FROM (
        SELECT count(*) AS n FROM master WHERE driver_name IS NOT NULL
        GROUP BY race_id, driver_name)
    GROUP BY n
    UNION ALL
    SELECT 'range', 'position', MAP {'min': min(position), 'max': max(position)} FROM master
    UNION ALL
    SELECT 'range', 'qualifying_position',
        MAP {'min': min(qualifying_position), 'max': max(qualifying_position)}
    FROM master
    UNION ALL
    SELECT 'describe', 'points', MAP {
        'count': count(points), 'mean': avg(points), 'std': stddev_samp(points),
        'min': min(points), 'p25': quantile_cont(points, 0.25), 'p50': quantile_cont(points, 0.5),
        'p75': quantile_cont(points, 0.75), 'max': max(points)}
    FROM master
    UNION ALL
    SELECT 'cardinality', column_name, MAP {'distinct': n_distinct}
    FROM master_profile WHERE data_type = 'string'
    UNION ALL
    SELECT 'target', is_podium::VARCHAR,
        MAP {'count': count(*), 'percent': 100 * count(*) / (SELECT count(*) FROM master)}
    FROM master GROUP BY is_podium
    UNION ALL
    SELECT 'correlation', column_b, MAP {'pearson': corr}
    FROM correlations WHERE column_a = 'is_podium'
)
SELECT section, item, unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics)) AS value
FROM figures
