-- uses: master
SELECT team, avg(position) AS avg_finish, avg(points) AS avg_points, avg(is_podium) AS podium_rate
FROM master
WHERE team IS NOT NULL
GROUP BY team
