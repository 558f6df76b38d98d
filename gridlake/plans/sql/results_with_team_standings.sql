SELECT r.*, r.race_id AS race_round,
    t.* EXCLUDE (race_round) RENAME (position AS position_constructor)
FROM race_results r
LEFT JOIN constructor_standings t ON r.race_id = t.race_round AND r.team = t.constructor
