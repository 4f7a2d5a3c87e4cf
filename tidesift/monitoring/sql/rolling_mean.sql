SELECT seq, cpu_usage, avg(cpu_usage) OVER (ORDER BY seq ROWS 9 PRECEDING) AS smoothed
FROM metrics_log
WHERE NOT isnan(cpu_usage)
