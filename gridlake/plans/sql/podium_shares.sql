-- uses: master
SELECT is_podium, 100 * count(*) / (SELECT count(*) FROM master) AS percent
FROM master
GROUP BY is_podium
