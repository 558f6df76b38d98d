-- uses: master
SELECT driver_name, avg(position) AS avg_finish, avg(qualifying_position) AS avg_qualifying,
    avg(is_podium) AS podium_rate, avg(points) AS avg_points, count(*) AS races
FROM master
WHERE driver_name IS NOT NULL
GROUP BY driver_name
