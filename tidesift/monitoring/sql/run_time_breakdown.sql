SELECT run_id, (epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 1e6 AS wall_seconds,
    sum(micros) / 1e6 AS timed_seconds, max(epoch_us(started_at) - epoch_us(previous_end)) / 1e6 AS longest_gap_seconds,
    sum(rows_added)::BIGINT AS rows_loaded, IF(wall_seconds = 0, 0, rows_loaded / wall_seconds) AS end_to_end_rate
FROM (SELECT *, lag(ended_at) OVER (PARTITION BY run_id ORDER BY chunk_id) AS previous_end FROM readings
    WHERE micros >= 0)
GROUP BY run_id
