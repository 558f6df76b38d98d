-- uses: master_profile
WITH tops AS (
    SELECT column_name, value AS top_value, count(*) AS n
    FROM master_cells
    WHERE value IS NOT NULL AND data_type = 'string'
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) = 1
)
SELECT column_name, n_distinct, n_distinct / nullif(n_rows, 0) AS distinct_ratio, top_value,
    coalesce(n, 0) AS top_count, row_number() OVER (ORDER BY n_distinct DESC, column_name) AS place
FROM master_profile
LEFT JOIN tops USING (column_name)
WHERE data_type = 'string'
