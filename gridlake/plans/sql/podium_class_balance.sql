-- uses: master
WITH scoped AS (
    SELECT unnest(['all', coalesce(year(race_date)::VARCHAR, 'unknown')]) AS scope, is_podium
    FROM master
)
SELECT scope, is_podium, count(*) AS n_rows,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY scope) AS percent
FROM scoped
GROUP BY scope, is_podium
