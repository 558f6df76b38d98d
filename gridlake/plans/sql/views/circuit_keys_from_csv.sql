SELECT * REPLACE (
    if(circuit_name IN ('', 'NA', 'N/A', 'NULL', 'None', 'NaN', 'nan'), NULL, circuit_name)
        AS circuit_name)
FROM main.circuits_metadata
