-- uses: master
WITH gaps (layers, table_name, cells) AS (
    SELECT ['bronze', 'silver'], 'race_results', [UNPACK(COLUMNS(*)::VARCHAR)] FROM race_results
    UNION ALL
    SELECT ['bronze'], 'qualifying_results', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM qualifying_without_nan
    UNION ALL
    SELECT ['silver'], 'qualifying_results', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_qualifying
    UNION ALL
    SELECT ['bronze', 'silver'], 'driver_standings', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM silver_standings
    UNION ALL
    SELECT ['bronze', 'silver'], 'constructor_standings', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM constructor_standings
    UNION ALL
    SELECT ['bronze', 'silver'], 'circuits_metadata', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM silver_circuits
    UNION ALL
    SELECT ['bronze', 'silver'], 'historical_drivers', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM silver_careers
    UNION ALL
    SELECT ['gold'], 'master_table', [UNPACK(COLUMNS(*)::VARCHAR)] FROM master
)
SELECT unnest(layers) AS layer, table_name, count(*) AS n_rows, max(len(cells)) AS n_columns,
    sum(len(cells) - list_count(cells))::BIGINT AS n_missing
FROM gaps
GROUP BY layers, table_name
