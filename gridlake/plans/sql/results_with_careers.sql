-- uses: silver_careers
SELECT * FROM race_results LEFT JOIN silver_careers USING (driver_name)
