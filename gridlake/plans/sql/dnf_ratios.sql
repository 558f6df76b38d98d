-- uses: current_results
WITH starts AS (
    SELECT unnest(['driver', 'team', 'circuit', 'all']) AS level,
        unnest([driver_name, team, circuit, 'all']) AS name,
        upper(trim(finish_status, ' ')) AS status, laps_completed
    FROM current_results
)
SELECT level, name, count(*) AS starts, count(*) FILTER (status = 'DNF') AS dnfs,
    dnfs / count(*) AS dnf_ratio, avg(laps_completed) FILTER (status = 'DNF') AS avg_laps_at_dnf
FROM starts
WHERE status <> 'DNS' AND name IS NOT NULL
GROUP BY level, name
