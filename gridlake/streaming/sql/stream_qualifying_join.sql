SELECT DISTINCT race_id, driver_name, q.published_at AS qualifying_at, r.published_at AS result_at,
    qualifying_position, position, qualifying_position - position AS grid_to_finish_delta
FROM race_results r
JOIN qualifying_results q USING (race_id, driver_name)
WHERE r.published_at BETWEEN q.published_at AND q.published_at + INTERVAL 72 HOURS
