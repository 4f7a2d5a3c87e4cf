SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS n_batches,
    coalesce(sum(rows_processed), 0)::BIGINT AS rows_processed,
    min(rows_per_second) AS min_rate, avg(rows_per_second) AS mean_rate, max(rows_per_second) AS max_rate,
    avg(cpu_usage) FILTER (isfinite(cpu_usage)) AS mean_cpu, max(memory_mb)
    FILTER (isfinite(memory_mb)) AS max_memory_mb,
    max(processing_time) FILTER (isfinite(processing_time)) AS max_processing_time
FROM log
WHERE logged_at IS NOT NULL AND has_rate AND isfinite(rows_per_second)
GROUP BY hour_start
