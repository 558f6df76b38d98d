-- uses: correlations
WITH RECURSIVE links AS (
    SELECT column_a, column_b
    FROM correlations
    WHERE (abs(corr) >= 0.9 OR column_a = column_b) AND 'is_podium' NOT IN (column_a, column_b)
), reached (column_name, other) AS (
    FROM links
    UNION
    SELECT column_name, column_b FROM reached JOIN links ON other = column_a
)
SELECT column_name, min(other) AS group_name, count(*) AS group_size,
    (SELECT count(*) - 1 FROM links WHERE column_a = column_name) AS n_links
FROM reached
GROUP BY column_name
