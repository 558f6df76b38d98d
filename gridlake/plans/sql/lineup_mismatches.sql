-- uses: current_results
WITH teams AS (
    SELECT race_round, constructor,
        [trim(n, ' ') FOR n IN split(driver_lineup, '/') IF trim(n, ' ') <> ''] AS listed,
        list(trim(driver_name, ' ')) AS raced
    FROM constructor_standings
    JOIN current_results ON race_id = race_round AND team = constructor
    WHERE driver_lineup IS NOT NULL
    GROUP BY race_round, constructor, driver_lineup
), names AS (
    SELECT *, unnest(listed || raced) AS driver_name FROM teams
)
SELECT DISTINCT race_round, constructor, driver_name,
    if(driver_name IN listed, 'listed_only', 'raced_only') AS side
FROM names
WHERE (driver_name IN listed) <> (driver_name IN raced)
