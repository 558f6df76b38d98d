SELECT published_at::DATE AS published_on, count(*) AS n_rows,
    count(*) - count(DISTINCT r) AS n_duplicates,
    count(*) - count(driver_name) AS n_no_driver, count(*) - count(position) AS n_no_position,
    count(*) FILTER (position NOT BETWEEN 1 AND 20 OR points NOT BETWEEN 0 AND 26)
        AS n_out_of_range,
    count(*) FILTER (published_at::DATE - race_date > 1) AS n_late
FROM race_results r
GROUP BY published_on
