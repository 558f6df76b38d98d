-- uses: join_keys
WITH marked AS (
    SELECT *, EXISTS (
        FROM join_keys other
        WHERE other.table_name = own.table_name AND other.is_result = NOT own.is_result
            AND other.race_id IS NOT DISTINCT FROM own.race_id
            AND other.key_name IS NOT DISTINCT FROM own.key_name) AS matched
    FROM join_keys own
)
SELECT table_name, count(*) FILTER (is_result AND matched) AS n_matched,
    count(*) FILTER (is_result AND NOT matched) AS n_unmatched,
    count(DISTINCT (race_id, key_name)) FILTER (is_result AND NOT matched) AS n_unmatched_keys,
    count(*) FILTER (NOT is_result AND NOT matched) AS n_unused,
    100 * n_matched / nullif(n_matched + n_unmatched, 0) AS matched_pct
FROM marked
GROUP BY table_name
