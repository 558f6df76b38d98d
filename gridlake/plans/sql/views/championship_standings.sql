-- uses: silver_standings
SELECT DISTINCT s.*, championship_id
FROM silver_standings s
JOIN (SELECT DISTINCT race_id, championship_id FROM race_results) ON race_id = race_round
