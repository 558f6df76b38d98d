-- uses: silver_circuits
SELECT r.* RENAME (country AS country_x), c.* RENAME (country AS country_y)
FROM race_results r
LEFT JOIN silver_circuits c ON r.circuit = c.circuit_name
