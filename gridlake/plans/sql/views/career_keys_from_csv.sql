SELECT * REPLACE (
    if(driver_name IN ('', 'NA', 'N/A', 'NULL', 'None', 'NaN', 'nan'), NULL, driver_name)
        AS driver_name)
FROM main.historical_drivers
