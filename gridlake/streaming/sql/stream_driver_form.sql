-- uses: current_results
SELECT driver_name, count(*) AS n_races, min(race_id) AS first_race_id,
    max(race_id) AS last_race_id, avg(position) AS form_finish, avg(points) AS form_points
FROM (
    FROM current_results
    QUALIFY row_number() OVER (PARTITION BY driver_name ORDER BY race_id DESC) <= 5)
GROUP BY driver_name
