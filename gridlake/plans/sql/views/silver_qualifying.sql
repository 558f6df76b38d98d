-- uses: qualifying_without_nan
SELECT * REPLACE (
    coalesce(q2_time, '00:00.000') AS q2_time,
    coalesce(q3_time, '00:00.000') AS q3_time)
FROM qualifying_without_nan
