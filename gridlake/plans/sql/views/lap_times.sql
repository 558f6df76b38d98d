WITH texts (text) AS (
    SELECT fastest_lap_time FROM race_results
    UNION SELECT lap_record FROM circuits_metadata
    UNION SELECT unnest([q1_time, q2_time, q3_time]) FROM qualifying_results
)
SELECT text,
    (60000 * try_cast(split_part(text, ':', 1) AS INT)
        + 1000 * try_cast(split_part(text, ':', 2) AS DECIMAL(9, 3)))::BIGINT AS ms
FROM texts
WHERE regexp_full_match(text, '\d\d?:[0-5]\d\.\d\d\d') AND ms > 0
