WITH steps AS (
    SELECT *, abs(epoch_us(logged_at) - epoch_us(lag(logged_at) OVER (ORDER BY seq))) AS step_micros
    FROM log
    WHERE logged_at IS NOT NULL
)
SELECT run_number, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_batches, min(logged_at) AS first_time,
    max(logged_at) AS last_time, coalesce(sum(rows_processed), 0)::BIGINT AS rows_processed
FROM (SELECT *, count(*) FILTER (step_micros > 300000000) OVER (ORDER BY seq) AS run_number FROM steps)
GROUP BY run_number
