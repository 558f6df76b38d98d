-- uses: silver_careers
WITH verdicts AS (
    SELECT driver_name,
        championships > career_length_years AS too_many_titles,
        race_wins > podiums AS wins_over_podiums,
        podiums > estimated_race_starts AS podiums_over_starts,
        career_length_years <> last_active_year - debut_year + 1 AS wrong_length,
        abs(win_rate_percent - 100 * race_wins / nullif(estimated_race_starts, 0)) > 0.006
            AS wrong_win_rate,
        abs(podium_rate_percent - 100 * podiums / nullif(estimated_race_starts, 0)) > 0.006
            AS wrong_podium_rate
    FROM silver_careers
)
SELECT driver_name, rule, count(*) AS n_rows
FROM verdicts
UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (driver_name))))
WHERE broken
GROUP BY ALL
