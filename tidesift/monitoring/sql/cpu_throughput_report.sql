SELECT seq, cpu_usage, rows_per_second FROM series
