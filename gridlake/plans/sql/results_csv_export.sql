SELECT * REPLACE (
    nullif(series, '') AS series, nullif(circuit, '') AS circuit, nullif(country, '') AS country,
    nullif(driver_name, '') AS driver_name, nullif(team, '') AS team,
    nullif(finish_status, '') AS finish_status, nullif(fastest_lap_time, '') AS fastest_lap_time,
    nullif(steward_notes, '') AS steward_notes)
FROM race_results
