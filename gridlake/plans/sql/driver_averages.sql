-- uses: driver_means
SELECT * FROM driver_means ORDER BY avg_finish, driver_name
