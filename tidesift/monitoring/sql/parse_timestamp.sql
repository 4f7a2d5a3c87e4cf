SELECT seq, "timestamp", logged_at FROM log
