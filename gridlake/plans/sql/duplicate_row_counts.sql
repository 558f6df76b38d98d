-- uses: master
WITH copies (table_name, counts) AS (
    SELECT 'race_results', list(n) FROM (SELECT count(*) n FROM race_results t GROUP BY t)
    UNION ALL
    SELECT 'qualifying_results', list(n)
    FROM (SELECT count(*) n FROM qualifying_without_nan t GROUP BY t)
    UNION ALL
    SELECT 'driver_standings', list(n) FROM (SELECT count(*) n FROM silver_standings t GROUP BY t)
    UNION ALL
    SELECT 'constructor_standings', list(n)
    FROM (SELECT count(*) n FROM constructor_standings t GROUP BY t)
    UNION ALL
    SELECT 'circuits_metadata', list(n) FROM (SELECT count(*) n FROM silver_circuits t GROUP BY t)
    UNION ALL
    SELECT 'historical_drivers', list(n) FROM (SELECT count(*) n FROM silver_careers t GROUP BY t)
    UNION ALL
    SELECT 'master_table', list(n) FROM (SELECT count(*) n FROM master t GROUP BY t)
)
SELECT table_name, coalesce(list_sum(counts), 0)::BIGINT AS n_rows,
    n_rows - coalesce(len(counts), 0) AS n_duplicates,
    coalesce(len([n FOR n IN counts IF n > 1]), 0) AS n_repeated
FROM copies
