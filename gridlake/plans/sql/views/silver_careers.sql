SELECT * REPLACE (
    if(win_rate_percent::VARCHAR LIKE '%nan', NULL, win_rate_percent) AS win_rate_percent,
    if(podium_rate_percent::VARCHAR LIKE '%nan', NULL, podium_rate_percent) AS podium_rate_percent)
FROM historical_drivers
