-- uses: current_results
SELECT race_id, driver_name, team, position, points, finish_status, published_at
FROM current_results
