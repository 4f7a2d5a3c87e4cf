SELECT run_id, count(*) AS n_readings, arg_min(mb, chunk_id) AS first_mb, arg_max(mb, chunk_id) AS last_mb,
    max(mb) AS peak_mb, IF(count(*) > 1, regr_slope(mb, chunk_id), NULL) AS mb_per_chunk
FROM (SELECT *, memory_bytes / 1048576 AS mb FROM readings WHERE memory_bytes IS NOT NULL)
GROUP BY run_id
