SELECT seq, 'bad_time' AS problem FROM log WHERE logged_at IS NULL
UNION ALL
SELECT seq, 'missing_value' FROM log
WHERE NOT coalesce(
    isfinite(processing_time) AND isfinite(rows_per_second) AND isfinite(cpu_usage) AND isfinite(memory_mb)
    AND rows_processed IS NOT NULL AND batch_size IS NOT NULL,
    false
)
UNION ALL
SELECT seq, 'wrong_rate'
FROM (SELECT *, IF(processing_time > 0, rows_processed / processing_time, 0) AS expected FROM log)
WHERE isfinite(processing_time) AND isfinite(rows_per_second) AND rows_processed IS NOT NULL
    AND abs(rows_per_second - expected) > 1e-6 * abs(expected)
UNION ALL
SELECT seq, 'repeated' FROM log
QUALIFY seq > min(seq) OVER (
    PARTITION BY "timestamp", processing_time, rows_processed, rows_per_second, cpu_usage, batch_size, memory_mb
)
