SELECT * EXCLUDE (steward_notes, published_at)
FROM race_results
ORDER BY points DESC NULLS LAST, race_id, driver_name NULLS LAST
