SELECT * EXCLUDE (steward_notes, published_at) FROM race_results
