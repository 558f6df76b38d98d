-- uses: current_results
WITH seasons AS (
    SELECT driver_name, year(race_date) AS season, count(*) AS entries,
        count(*) FILTER (position = 1) AS wins, wins / entries AS win_rate,
        count(*) FILTER (position <= 3) / entries AS podium_rate
    FROM current_results
    WHERE race_date IS NOT NULL
    GROUP BY driver_name, season
)
SELECT s.*, sum(e.entries)::BIGINT AS career_entries,
    sum(e.wins) / sum(e.entries) AS career_win_rate
FROM seasons s
JOIN seasons e ON e.driver_name = s.driver_name AND e.season <= s.season
GROUP BY ALL
