-- uses: qualifying_without_nan
SELECT * FROM qualifying_without_nan
WHERE driver_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY race_id, driver_name ORDER BY published_at DESC) = 1
