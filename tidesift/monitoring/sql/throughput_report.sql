SELECT batch_number, logged_at, rows_per_second, smoothed_throughput FROM series
