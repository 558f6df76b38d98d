-- uses: join_keys
SELECT table_name, race_id, key_name, count(*) FILTER (NOT is_result) AS n_matches,
    count(*) FILTER (is_result) AS n_results, n_results * (n_matches - 1) AS extra_rows
FROM join_keys
WHERE table_name <> 'circuits_metadata'
GROUP BY table_name, race_id, key_name
HAVING n_matches > 1 AND n_results > 0
