-- uses: current_results
SELECT driver_name, count(*) AS n_results, count(position) AS n_classified,
    stddev_samp(position) AS std_finish, quantile_cont(position, 0.5) AS median_finish,
    quantile_cont(position, 0.75) - quantile_cont(position, 0.25) AS iqr_finish,
    list_max([length(run) FOR run IN
        split(string_agg(if(points > 0, 'x', '-'), '' ORDER BY race_id), '-')])
        AS longest_points_streak
FROM current_results
GROUP BY driver_name
