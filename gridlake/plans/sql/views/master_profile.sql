-- uses: master_cells
SELECT c.ordinal, c.column_name, c.data_type, count(label) AS n_rows, count(value) AS n_non_null,
    count(DISTINCT if(c.data_type = 'double' AND value = '-0.0', '0.0', value)) AS n_distinct
FROM master_columns c
LEFT JOIN master_cells USING (column_name)
GROUP BY ALL
