-- uses: numeric_cells
WITH cells AS (
    SELECT *, max(value) FILTER (column_name = 'position') OVER (PARTITION BY row_no) AS position
    FROM numeric_cells
), ranks AS (
    SELECT column_name,
        rank() OVER (PARTITION BY column_name ORDER BY value)
            + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS x,
        rank() OVER (PARTITION BY column_name ORDER BY position)
            + (count(*) OVER (PARTITION BY column_name, position) - 1) / 2 AS y
    FROM cells
    WHERE value IS NOT NULL
)
SELECT column_name, count(x) AS n_rows,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS spearman
FROM (SELECT DISTINCT column_name FROM cells)
LEFT JOIN ranks USING (column_name)
GROUP BY column_name
