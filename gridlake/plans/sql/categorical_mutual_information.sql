-- uses: master_profile
WITH shares AS (
    SELECT column_name, value, count(*) / max(n_rows) AS p,
        sum(p) OVER (PARTITION BY column_name, value) AS p_value,
        sum(p) OVER (PARTITION BY column_name, label) AS p_label
    FROM master_cells
    JOIN master_profile USING (column_name, data_type)
    WHERE data_type = 'string'
    GROUP BY column_name, value, label
)
SELECT column_name, count(DISTINCT [value]) AS n_categories,
    sum(p * ln(p / (p_value * p_label))) AS mi
FROM shares
GROUP BY column_name
