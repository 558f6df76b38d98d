-- uses: team_means
SELECT * FROM team_means ORDER BY avg_points DESC NULLS LAST, team
