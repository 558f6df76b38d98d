-- uses: current_results
WITH winners AS (
    FROM result_amendments
    WHERE change_kind IN ('set', 'remove')
    QUALIFY row_number() OVER (
        PARTITION BY race_id, driver_name ORDER BY decided_at DESC, amendment_id DESC) = 1
)
SELECT race_id, driver_name, position, points, finish_status, amendment_id
FROM winners
WHERE change_kind = 'set'
UNION ALL
SELECT race_id, driver_name, position, points, finish_status, NULL
FROM current_results
ANTI JOIN winners USING (race_id, driver_name)
