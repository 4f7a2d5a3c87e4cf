SELECT seq, logged_at, rows_per_second, IF(count(*) OVER five = 5, avg(rows_per_second) OVER five, NULL) AS smoothed
FROM log
WHERE has_rate AND logged_at IS NOT NULL
WINDOW five AS (ORDER BY seq ROWS 4 PRECEDING)
