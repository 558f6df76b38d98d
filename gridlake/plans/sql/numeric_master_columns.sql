-- uses: numeric_master
SELECT * EXCLUDE (grid_to_finish_delta) FROM numeric_master
