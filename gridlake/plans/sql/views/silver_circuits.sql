SELECT * REPLACE (
    if(circuit_length_km::VARCHAR LIKE '%nan', NULL, circuit_length_km) AS circuit_length_km,
    if(race_distance_km::VARCHAR LIKE '%nan', NULL, race_distance_km) AS race_distance_km)
FROM circuits_metadata
