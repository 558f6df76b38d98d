WITH files AS (
    SELECT file_id, dataset,
        regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM raw_files
), lines AS (
    SELECT file_id, dataset, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM files
)
SELECT *,
    regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
    [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
FROM lines
WHERE line <> ''
