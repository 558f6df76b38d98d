SELECT r.race_id, r.driver_name, qualifying_position, position,
    qualifying_position - position AS grid_to_finish_delta
FROM race_results r
LEFT JOIN qualifying_results q
    ON r.race_id = q.race_id AND r.driver_name IS NOT DISTINCT FROM q.driver_name
