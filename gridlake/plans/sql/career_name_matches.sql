WITH names AS (
    SELECT driver_name AS name, bool_or(is_career) AS is_career,
        split(regexp_replace(trim(regexp_replace(lower(strip_accents(driver_name)), ' +', ' ', 'g'),
            ' '), ' jr\.$', ''), '') AS letters
    FROM (
        SELECT driver_name, false AS is_career FROM race_results
        UNION SELECT driver_name, true FROM historical_drivers)
    GROUP BY driver_name
), shortened AS (
    SELECT *, [letters[:i - 1] || letters[i + 1:] FOR i IN range(1, len(letters) + 1)] AS shorter
    FROM names
    WHERE array_to_string(letters, '') <> ''
)
SELECT a.name AS driver_name, b.name AS career_name, (a.letters <> b.letters)::BIGINT AS distance,
    count(*) OVER (PARTITION BY a.name) AS n_candidates
FROM shortened a
JOIN shortened b
    ON list_contains(a.shorter, b.letters) OR list_contains(b.shorter, a.letters)
    OR list_bool_or([a.shorter[i] = b.shorter[i] FOR i IN range(1, len(a.letters) + 1)])
WHERE NOT a.is_career AND b.is_career
