SELECT least(TRY_CAST(floor(cpu_usage) AS INT) // 10, 9) * 10 AS cpu_band, count(*) AS n_batches,
    avg(rows_per_second) AS mean_rate, median(rows_per_second) AS median_rate,
    row_number() OVER (ORDER BY median_rate DESC, cpu_band) = 1 AS is_best
FROM log
WHERE isfinite(cpu_usage) AND cpu_usage BETWEEN 0 AND 100 AND has_rate AND isfinite(rows_per_second)
GROUP BY cpu_band
