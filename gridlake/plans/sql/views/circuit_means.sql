-- uses: master
SELECT circuit, avg(position) AS avg_finish, avg(qualifying_position - position) AS avg_overtakes,
    count(*) AS races
FROM master
WHERE circuit IS NOT NULL
GROUP BY circuit
