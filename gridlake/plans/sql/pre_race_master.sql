-- uses: driver_standings_before as driver_standings
-- uses: team_standings_before as constructor_standings
-- uses: master
SELECT * FROM master
