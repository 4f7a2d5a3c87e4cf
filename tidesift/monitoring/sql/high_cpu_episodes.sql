WITH measured AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY chunk_id)
        - row_number() OVER (PARTITION BY run_id, cpu_percent > 60 ORDER BY chunk_id) AS stretch
    FROM readings
    WHERE isfinite(cpu_percent)
)
SELECT run_id, min(chunk_id) AS first_chunk_id, max(chunk_id) AS last_chunk_id, count(*) AS n_readings,
    max(cpu_percent) AS peak_cpu, min(started_at) AS started_at, max(ended_at) AS ended_at
FROM measured
WHERE cpu_percent > 60
GROUP BY run_id, stretch
