-- uses: current_results, championship_standings
WITH features AS (
    SELECT (r.position <= 3)::INT AS label,
        unnest(['position', 'total_points', 'wins', 'podiums', 'points_per_race']) AS feature,
        unnest([s.position, s.total_points, s.wins, s.podiums, s.points_per_race]) AS same,
        unnest([p.position, p.total_points, p.wins, p.podiums, p.points_per_race]) AS previous
    FROM current_results r
    LEFT JOIN (SELECT DISTINCT * FROM silver_standings) s
        ON r.race_id = s.race_round AND r.driver_name = s.driver_name
    ASOF LEFT JOIN championship_standings p
        ON r.championship_id = p.championship_id AND r.driver_name = p.driver_name
        AND r.race_id > p.race_round
    WHERE r.position IS NOT NULL
)
SELECT feature, count(same - previous) AS n_rows,
    nullif(corr(label, same) FILTER (previous IS NOT NULL), 'NaN') AS corr_same,
    nullif(corr(label, previous) FILTER (same IS NOT NULL), 'NaN') AS corr_previous,
    nullif(corr(label, same - previous), 'NaN') AS corr_change
FROM features
GROUP BY feature
