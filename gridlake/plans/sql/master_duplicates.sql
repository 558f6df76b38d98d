-- uses: master
SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM master)) AS n_duplicates FROM master
