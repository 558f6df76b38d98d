WITH missing AS (SELECT unnest(['', 'NA', 'N/A', 'NULL', 'None', 'NaN', 'nan']))
SELECT * REPLACE (
    if(constructor IN (FROM missing), NULL, constructor) AS constructor,
    if(engine IN (FROM missing), NULL, engine) AS engine,
    if(team_principal IN (FROM missing), NULL, team_principal) AS team_principal,
    if(driver_lineup IN (FROM missing), NULL, driver_lineup) AS driver_lineup)
FROM constructor_standings
