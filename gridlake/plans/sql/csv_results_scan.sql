-- uses: bad_cells
WITH accepted AS (
    SELECT file_id, line_no, map(list(column_name), list(cell)) AS cells
    FROM delivered_cells
    ANTI JOIN bad_cells USING (file_id, line_no)
    WHERE dataset = 'race_results'
    GROUP BY ALL
)
SELECT file_id, line_no,
    cells['race_id']::BIGINT AS race_id, cells['championship_id']::BIGINT AS championship_id,
    cells['series'] AS series, cells['race_date']::DATE AS race_date, cells['circuit'] AS circuit,
    cells['country'] AS country, cells['driver_name'] AS driver_name, cells['team'] AS team,
    cells['car_number']::BIGINT AS car_number, cells['position']::BIGINT AS position,
    cells['points']::BIGINT AS points, cells['laps_completed']::BIGINT AS laps_completed,
    cells['finish_status'] AS finish_status, cells['fastest_lap_time'] AS fastest_lap_time,
    cells['steward_notes'] AS steward_notes, cells['published_at']::TIMESTAMP AS published_at
FROM accepted
