SELECT race_id, driver_name, published_at, position, (position <= 3)::BIGINT AS is_podium,
    circuit_type, circuit_length_km, debut_year, race_wins
FROM (SELECT DISTINCT * FROM race_results)
LEFT JOIN circuits_metadata ON circuit = circuit_name
LEFT JOIN historical_drivers USING (driver_name)
WHERE position IS NOT NULL
