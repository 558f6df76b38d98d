-- uses: current_results, current_qualifying
SELECT r.*, q.qualifying_position, q.gap_to_pole
FROM current_results r
LEFT JOIN current_qualifying q USING (race_id, driver_name)
