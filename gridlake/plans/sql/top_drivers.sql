-- uses: driver_means
SELECT *, row_number() OVER (ORDER BY avg_finish, driver_name) AS place
FROM driver_means
QUALIFY place <= 10
