SELECT * REPLACE (
    if(points_per_race::VARCHAR LIKE '%nan', NULL, points_per_race) AS points_per_race)
FROM driver_standings
