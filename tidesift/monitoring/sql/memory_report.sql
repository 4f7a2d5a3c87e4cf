SELECT seq, logged_at, memory_mb FROM series
