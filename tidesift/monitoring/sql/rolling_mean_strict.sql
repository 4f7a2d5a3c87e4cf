SELECT seq, memory_mb, IF(count(*) OVER five = 5, avg(memory_mb) OVER five, NULL) AS smoothed
FROM metrics_log
WHERE NOT isnan(memory_mb)
WINDOW five AS (ORDER BY seq ROWS 4 PRECEDING)
