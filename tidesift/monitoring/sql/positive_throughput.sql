SELECT * EXCLUDE (has_rate, logged_at) FROM log WHERE has_rate
