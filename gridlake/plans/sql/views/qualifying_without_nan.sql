-- NaN is found by its text: DuckDB may skip isnan() on the strength of Parquet statistics.
SELECT * REPLACE (if(gap_to_pole::VARCHAR LIKE '%nan', NULL, gap_to_pole) AS gap_to_pole)
FROM qualifying_results
