-- uses: delivered_lines, declared_columns
WITH written AS (
    SELECT file_id, dataset, generate_subscripts(split(line, ','), 1) AS ordinal,
        unnest(split(line, ',')) AS raw_name
    FROM delivered_lines
    WHERE line_no = 1
), fields AS (
    SELECT *, replace(lower(trim(raw_name, ' ')), ' ', '_') AS column_name FROM written
), expected AS (
    SELECT file_id, dataset, column_name, column_type
    FROM raw_files JOIN declared_columns USING (dataset)
)
SELECT file_id, dataset, ordinal, raw_name, column_name,
    CASE WHEN ordinal IS NULL THEN 'lacking' WHEN column_type IS NULL THEN 'unknown'
        ELSE 'declared' END AS status
FROM fields
FULL JOIN expected USING (file_id, dataset, column_name)
