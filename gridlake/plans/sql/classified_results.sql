SELECT * FROM race_results WHERE position IS NOT NULL
