-- uses: current_results
SELECT d.team, d.race_date, count(r.race_id) AS n_results,
    count(*) FILTER (position <= 3) AS n_podiums, count(DISTINCT driver_name) AS n_drivers,
    avg(position) AS avg_finish, avg(points) AS avg_points
FROM (SELECT DISTINCT team, race_date FROM current_results) d
LEFT JOIN current_results r ON r.team = d.team AND d.race_date - r.race_date BETWEEN 1 AND 90
WHERE d.team IS NOT NULL AND d.race_date IS NOT NULL
GROUP BY ALL
