-- uses: current_results
WITH RECURSIVE meetings AS (
    SELECT a.driver_name, b.driver_name AS opponent, count(*) AS n,
        count(*) FILTER (a.position < b.position) AS won
    FROM current_results a
    JOIN current_results b ON a.race_id = b.race_id AND a.position <> b.position
    GROUP BY ALL
), ratings (pass, driver_name, duels, duels_won, strength) AS (
    SELECT 0, driver_name, sum(n)::BIGINT, sum(won)::BIGINT, 1::DOUBLE FROM meetings GROUP BY ALL
    UNION ALL
    SELECT own.pass + 1, own.driver_name, own.duels, own.duels_won,
        (own.duels_won + 1) / (2 / (own.strength + 1) + sum(n / (own.strength + other.strength)))
    FROM ratings own
    JOIN meetings USING (driver_name)
    JOIN ratings other ON other.driver_name = opponent
    WHERE own.pass < 20
    GROUP BY own.pass, own.driver_name, own.duels, own.duels_won, own.strength
)
SELECT * EXCLUDE (pass) FROM ratings WHERE pass = 20
