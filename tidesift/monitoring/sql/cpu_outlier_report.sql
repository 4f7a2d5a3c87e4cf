SELECT seq, cpu_usage, rows_per_second, cpu_usage > 40 AS is_outlier,
    IF(is_outlier, TRY_CAST(trunc(cpu_usage) AS BIGINT) || '%', NULL) AS label
FROM log
WHERE has_rate AND NOT isnan(cpu_usage)
