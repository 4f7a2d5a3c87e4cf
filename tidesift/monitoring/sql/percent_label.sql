SELECT seq, cpu_usage, TRY_CAST(trunc(cpu_usage) AS BIGINT) || '%' AS label FROM metrics_log
