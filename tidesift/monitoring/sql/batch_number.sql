SELECT seq, logged_at, batch_number FROM numbered_log
