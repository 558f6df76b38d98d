-- uses: current_entries
WITH entries AS (
    SELECT *, qualifying_position BETWEEN 1 AND 20 AND position BETWEEN 1 AND 20 AS is_pair
    FROM current_entries
    WHERE circuit IS NOT NULL
)
SELECT circuit, circuit_type, count(DISTINCT race_id) AS n_races,
    count(*) FILTER (is_pair) AS n_pairs,
    avg(abs(qualifying_position - position)) FILTER (is_pair) AS avg_swing,
    nullif(corr(qualifying_position, position) FILTER (is_pair), 'NaN') AS grid_finish_corr,
    avg((position = 1)::INT) FILTER (is_pair AND qualifying_position = 1) AS pole_win_rate
FROM entries
LEFT JOIN circuits_metadata ON circuit = circuit_name
GROUP BY ALL
