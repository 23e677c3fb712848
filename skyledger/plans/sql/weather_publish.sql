SELECT * EXCLUDE (fetched_at) FROM @published_events
