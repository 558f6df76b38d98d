-- uses: numeric_cells
WITH placed AS (
    SELECT column_name, value, count(*) OVER whole AS total,
        min(value) OVER whole AS low, max(value) OVER whole AS high
    FROM numeric_cells
    WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name,
    if(high = low, 0, least(floor((20 * (value - low)) / (high - low)), 19))::BIGINT AS bin,
    count(*) AS n_values, count(*) / max(total) AS share,
    min(value) AS min_value, max(value) AS max_value
FROM placed
GROUP BY column_name, bin
