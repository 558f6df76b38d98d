-- uses: current_results
WITH RECURSIVE seats AS (
    FROM current_results WHERE lower(replace(driver_name, ' ', '')) <> 'guestdriver'
), links AS (
    SELECT DISTINCT a.driver_name, b.driver_name AS mate
    FROM seats a JOIN seats b USING (race_id, team)
    WHERE a.driver_name <> b.driver_name
), reached (driver_name, origin) AS (
    SELECT driver_name, driver_name FROM seats
    UNION
    SELECT mate, origin FROM reached JOIN links USING (driver_name) WHERE origin < mate
)
SELECT driver_name, min(origin) AS group_name,
    count(*) OVER (PARTITION BY min(origin)) AS group_size,
    (SELECT count(*) FROM links WHERE links.driver_name = reached.driver_name) AS n_teammates
FROM reached
GROUP BY driver_name
