-- uses: correlations
SELECT column_a AS target, column_b AS column_name, n_rows, corr,
    row_number() OVER (
        PARTITION BY column_a
        ORDER BY round(if(column_a = 'position', corr, -corr), 12) NULLS LAST, column_b) AS place
FROM correlations
WHERE column_a IN ('is_podium', 'position')
