-- uses: master
SELECT row_number() OVER () AS ordinal, column_name,
    CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(kind)
    END AS data_type
FROM (SELECT typeof(first(COLUMNS(*))) AS "\0" FROM master)
UNPIVOT (kind FOR column_name IN (COLUMNS(*)))
