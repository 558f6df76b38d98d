-- uses: master
SELECT is_podium, count(*) AS n_rows FROM master GROUP BY is_podium ORDER BY n_rows DESC
