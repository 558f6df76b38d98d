-- uses: master_profile, numeric_cells
WITH medians AS (
    SELECT column_name, quantile_cont(value, 0.5) AS median FROM numeric_cells GROUP BY column_name
), actions AS (
    SELECT column_name, median, n_rows - n_non_null AS n_null,
        CASE WHEN n_null > 0.3 * n_rows THEN 'drop_missing'
             WHEN data_type = 'string' AND n_distinct >= 0.8 * n_rows THEN 'drop_identifier'
             WHEN data_type IN ('bigint', 'double') AND n_null > 0 THEN 'fill_median'
             ELSE 'keep' END AS action
    FROM master_profile
    LEFT JOIN medians USING (column_name)
)
SELECT column_name, action, n_null, if(action = 'fill_median', median, NULL) AS fill_value,
    CASE action WHEN 'keep' THEN n_null WHEN 'fill_median' THEN 0 END AS n_null_after
FROM actions
