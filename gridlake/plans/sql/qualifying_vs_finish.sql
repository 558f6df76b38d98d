-- uses: current_entries
WITH pairs AS (
    SELECT qualifying_position, position,
        count(*) OVER (PARTITION BY qualifying_position) AS starters,
        cume_dist() OVER (PARTITION BY qualifying_position ORDER BY position) AS so_far
    FROM current_entries
    WHERE qualifying_position BETWEEN 1 AND 20 AND position BETWEEN 1 AND 20
)
SELECT qualifying_position, position, count(*) AS n_results, count(*) / max(starters) AS share,
    max(so_far) AS share_or_better
FROM pairs
GROUP BY ALL
