-- uses: current_results
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY race_id, position) AS holders,
        count(position) OVER (PARTITION BY race_id) AS field
    FROM current_results
)
SELECT race_id, count(*) AS n_entries, count(position) AS n_classified,
    count(DISTINCT position) FILTER (holders > 1) AS n_shared,
    n_classified - count(DISTINCT position) FILTER (position BETWEEN 1 AND field) AS n_gaps,
    count(*) FILTER (position <= 3) AS n_podiums, coalesce(sum(points), 0)::BIGINT AS sum_points,
    n_classified > 0 AND n_gaps = 0 AS ok
FROM entries
GROUP BY race_id
