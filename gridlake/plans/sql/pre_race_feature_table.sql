-- uses: current_entries
SELECT race_id, driver_name, qualifying_position, gap_to_pole, circuit_type, circuit_length_km,
    count(*) OVER career AS prior_races,
    avg((position = 1)::INT) OVER career AS prior_win_rate,
    avg((position <= 3)::INT) OVER career AS prior_podium_rate,
    avg(position) OVER form AS form_finish,
    if(team IS NULL, NULL, avg(points) OVER squad) AS team_prior_points,
    (position <= 3)::BIGINT AS is_podium
FROM current_entries
LEFT JOIN circuits_metadata ON circuit = circuit_name
WHERE position IS NOT NULL
WINDOW
    career AS (
        PARTITION BY driver_name ORDER BY race_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    form AS (PARTITION BY driver_name ORDER BY race_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
    squad AS (PARTITION BY team ORDER BY race_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
