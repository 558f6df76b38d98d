-- uses: numeric_master
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::DOUBLE AS "\0" FROM numeric_master)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
