-- uses: master, master_columns
SELECT *
FROM (
    FROM (SELECT is_podium AS label, COLUMNS(*)::VARCHAR AS "\0" FROM master)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (label)))))
JOIN master_columns USING (column_name)
