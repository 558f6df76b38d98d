-- uses: current_results
SELECT driver_name, count(*) AS races, avg(position) AS avg_finish,
    avg((position <= 3)::INT) AS podium_rate, avg(points) AS avg_points
FROM current_results
WHERE position IS NOT NULL
GROUP BY driver_name
