-- uses: bad_cells
SELECT file_id, line_no, dataset, reason, NULL::VARCHAR AS column_name, NULL::VARCHAR AS cell
FROM delivered_records
WHERE reason IS NOT NULL AND dataset IN (SELECT dataset FROM declared_columns)
UNION ALL
SELECT file_id, line_no, dataset, 'bad_value', arg_min(column_name, ordinal), arg_min(cell, ordinal)
FROM bad_cells
GROUP BY file_id, line_no, dataset
