SELECT *, coalesce(position <= 3, false)::BIGINT AS is_podium FROM race_results
