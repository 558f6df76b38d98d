SELECT *, race_id AS race_round FROM race_results
