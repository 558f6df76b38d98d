-- uses: circuit_means
SELECT * FROM circuit_means ORDER BY avg_overtakes DESC NULLS LAST, circuit
