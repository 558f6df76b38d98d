WITH dated AS (
    SELECT *, coalesce(year(race_date), 0) AS season FROM race_results
), stored AS (
    FROM dated
    QUALIFY season <> 2024 OR (driver_name IS NOT NULL AND row_number() OVER (
        PARTITION BY season, race_id, driver_name ORDER BY published_at DESC) = 1)
)
SELECT season, championship_id, count(*) AS n_rows, count(DISTINCT race_id) AS n_races,
    coalesce(sum(points), 0)::BIGINT AS sum_points, max(published_at) AS last_published
FROM stored
GROUP BY ALL
