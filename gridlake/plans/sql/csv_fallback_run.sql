-- uses: qualifying_keys_from_csv as qualifying_results
-- uses: circuit_keys_from_csv as circuits_metadata
-- uses: career_keys_from_csv as historical_drivers
-- uses: master_cells
WITH reloaded AS (
    SELECT column_name, data_type,
        CASE WHEN value NOT IN ('', 'NA', 'N/A', 'NULL', 'None', 'NaN', 'nan') THEN value END
            AS value
    FROM master_cells
)
SELECT column_name, count(r.data_type) AS n_rows, count(value) AS n_non_null,
    count(DISTINCT if(c.data_type = 'double' AND value = '-0.0', '0.0', value)) AS n_distinct,
    CASE WHEN c.data_type = 'string' THEN coalesce(sum(length(value)), 0)::BIGINT END AS n_chars
FROM master_columns c
LEFT JOIN reloaded r USING (column_name)
GROUP BY column_name, c.data_type
