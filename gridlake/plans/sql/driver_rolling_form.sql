-- uses: current_entries
SELECT race_id, driver_name, count(*) OVER form AS n_previous,
    avg(position) OVER form AS form_finish, avg(qualifying_position) OVER form AS form_qualifying,
    avg(points) OVER form AS form_points
FROM current_entries
WINDOW form AS (PARTITION BY driver_name ORDER BY race_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
