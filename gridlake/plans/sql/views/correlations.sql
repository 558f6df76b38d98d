-- uses: numeric_cells
WITH cells AS MATERIALIZED (FROM numeric_cells)
SELECT a.column_name AS column_a, b.column_name AS column_b,
    count(a.value + b.value) AS n_rows,
    CASE WHEN min(a.value + 0 * b.value) < max(a.value + 0 * b.value)
          AND min(b.value + 0 * a.value) < max(b.value + 0 * a.value)
        THEN corr(a.value, b.value) END AS corr
FROM cells a
JOIN cells b USING (row_no)
GROUP BY ALL
