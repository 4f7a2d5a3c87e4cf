SELECT batch_size, count(*) AS n_batches, sum(rows_processed) / sum(processing_time) AS overall_rate,
    avg(memory_mb) FILTER (isfinite(memory_mb)) AS mean_memory_mb,
    max(memory_mb) FILTER (isfinite(memory_mb)) AS max_memory_mb,
    nullif(corr(cpu_usage, rows_per_second) FILTER (isfinite(cpu_usage)), 'nan') AS cpu_rate_correlation
FROM log
WHERE has_rate AND isfinite(rows_per_second) AND processing_time > 0 AND isfinite(processing_time)
    AND rows_processed IS NOT NULL
GROUP BY batch_size
