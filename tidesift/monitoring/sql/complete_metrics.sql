SELECT * FROM metrics_log WHERE NOT isnan(cpu_usage) AND NOT isnan(rows_per_second)
