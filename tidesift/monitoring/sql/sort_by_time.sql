SELECT * EXCLUDE has_rate FROM log ORDER BY logged_at NULLS LAST, seq
