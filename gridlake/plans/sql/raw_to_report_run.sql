-- uses: delivered_cells
WITH records AS (
    SELECT dataset, map(list(column_name), list(cell)) AS text,
        map(list(column_name),
            list(try_cast(regexp_extract(cell, '^-?\d+$') AS BIGINT))) AS whole
    FROM delivered_cells
    GROUP BY dataset, file_id, line_no
), rows AS (
    SELECT dataset, coalesce(whole['race_id'], whole['race_round']) AS race,
        text['driver_name'] AS driver_name, coalesce(text['team'], text['constructor']) AS team,
        coalesce(text['circuit'], text['circuit_name']) AS circuit, whole['position'] AS position,
        whole['qualifying_position'] AS grid, whole['points'] AS points
    FROM records
)
SELECT r.driver_name, avg(r.position) AS avg_finish, avg(q.grid) AS avg_qualifying,
    avg((r.position <= 3)::INT) AS podium_rate, avg(r.points) AS avg_points, count(r.race) AS races
FROM (FROM rows WHERE dataset = 'race_results') r
LEFT JOIN (FROM rows WHERE dataset = 'qualifying_results') q
    ON r.race IS NOT DISTINCT FROM q.race AND r.driver_name = q.driver_name
LEFT JOIN (FROM rows WHERE dataset = 'circuits_metadata') c
    ON r.circuit IS NOT DISTINCT FROM c.circuit
LEFT JOIN (FROM rows WHERE dataset = 'driver_standings') d
    ON r.race IS NOT DISTINCT FROM d.race AND r.driver_name = d.driver_name
LEFT JOIN (FROM rows WHERE dataset = 'constructor_standings') t
    ON r.race IS NOT DISTINCT FROM t.race AND r.team IS NOT DISTINCT FROM t.team
LEFT JOIN (FROM rows WHERE dataset = 'historical_drivers') h ON r.driver_name = h.driver_name
WHERE r.position IS NOT NULL AND r.driver_name IS NOT NULL
GROUP BY r.driver_name
