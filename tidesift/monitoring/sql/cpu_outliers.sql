SELECT * FROM metrics_log WHERE cpu_usage > 40 AND NOT isnan(cpu_usage)
