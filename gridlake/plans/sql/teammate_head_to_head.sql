-- uses: current_entries
SELECT a.driver_name AS driver_a, b.driver_name AS driver_b, count(*) AS n_races,
    count(*) FILTER (a.position < b.position) AS a_finished_ahead,
    count(*) FILTER (b.position < a.position) AS b_finished_ahead,
    count(*) FILTER (a.qualifying_position < b.qualifying_position) AS a_qualified_ahead,
    count(*) FILTER (b.qualifying_position < a.qualifying_position) AS b_qualified_ahead
FROM current_entries a
JOIN current_entries b USING (race_id, team)
WHERE a.driver_name < b.driver_name
GROUP BY ALL
