-- uses: silver_qualifying
SELECT r.*, q.* EXCLUDE (race_id, driver_name) RENAME (
    circuit AS circuit_qual, team AS team_qual, car_number AS car_number_qual,
    published_at AS published_at_qual)
FROM race_results r
LEFT JOIN silver_qualifying q
    ON r.race_id = q.race_id AND r.driver_name IS NOT DISTINCT FROM q.driver_name
