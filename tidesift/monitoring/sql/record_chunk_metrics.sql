SELECT run_id, chunk_id, outcome AS status,
    replace(strftime(ended_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS "timestamp", seconds AS processing_time,
    rows_processed, IF(seconds <= 0, 0, rows_processed / seconds) AS rows_per_second,
    IF(isnan(cpu_percent), NULL, cpu_percent) AS cpu_usage, batch_size, memory_bytes / 1048576 AS memory_mb
FROM readings
WHERE outcome IN ('loaded', 'failed')
