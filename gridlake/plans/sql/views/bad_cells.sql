-- uses: delivered_cells, declared_columns
SELECT * FROM delivered_cells
JOIN declared_columns USING (dataset, column_name)
WHERE cell IS NOT NULL AND NOT CASE column_type
    WHEN 'BIGINT' THEN regexp_full_match(cell, '-?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
    WHEN 'DOUBLE' THEN regexp_full_match(cell, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
    WHEN 'DATE' THEN try_cast(cell AS DATE)::VARCHAR IS NOT DISTINCT FROM cell
    WHEN 'TIMESTAMP' THEN try_cast(cell AS TIMESTAMP_S)::VARCHAR IS NOT DISTINCT FROM cell
    ELSE true END
