-- uses: numeric_master
SELECT coalesce(COLUMNS(* EXCLUDE (is_podium))::DOUBLE, 0) AS "\0", is_podium FROM numeric_master
