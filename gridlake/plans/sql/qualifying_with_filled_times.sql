-- uses: silver_qualifying
SELECT * FROM silver_qualifying
