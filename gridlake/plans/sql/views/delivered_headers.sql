-- uses: delivered_lines
SELECT file_id, dataset, len(fields) AS width, generate_subscripts(fields, 1) AS ordinal,
    replace(lower(trim(unnest(fields), ' ')), ' ', '_') AS column_name
FROM delivered_lines
WHERE line_no = 1
