-- uses: delivered_cells
WITH columns AS (
    SELECT dataset, column_name, count(cell) AS n_non_null,
        CASE WHEN count(cell) = 0 THEN 'double'
             WHEN bool_and(regexp_full_match(cell, '-?\d+'))
                AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
             WHEN bool_and(regexp_full_match(cell, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?'))
                THEN 'double'
             ELSE 'string' END AS data_type,
        CASE data_type
            WHEN 'bigint' THEN count(DISTINCT try_cast(cell AS BIGINT))
            WHEN 'double' THEN count(DISTINCT try_cast(cell AS DOUBLE))
            ELSE count(DISTINCT cell) END AS n_distinct
    FROM (SELECT DISTINCT dataset, column_name FROM delivered_headers)
    LEFT JOIN delivered_cells USING (dataset, column_name)
    GROUP BY dataset, column_name
)
SELECT dataset, column_name, data_type,
    (SELECT count(*) FROM delivered_records r WHERE r.dataset = c.dataset AND reason IS NULL)
        AS n_rows,
    n_non_null, n_distinct
FROM columns c
