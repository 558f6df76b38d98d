-- uses: master
WITH checked AS (
    SELECT coalesce(year(race_date), 0) AS season,
        unnest(['position', 'qualifying_position', 'points']) AS column_name,
        unnest([position, qualifying_position, points]) AS value,
        unnest([1, 1, 0]) AS low, unnest([20, 20, 26]) AS high
    FROM master
)
SELECT season, column_name, min(value) AS min_value, max(value) AS max_value,
    count(*) FILTER (value < low) AS n_below, count(*) FILTER (value > high) AS n_above,
    count(*) - count(value) AS n_null, n_below + n_above = 0 AS ok
FROM checked
GROUP BY season, column_name
