-- uses: master_profile
SELECT * EXCLUDE (n_rows) FROM master_profile
