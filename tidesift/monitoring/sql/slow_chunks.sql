SELECT run_id, chunk_id, seconds, median(micros) OVER run / 1e6 AS median_seconds, rows_processed
FROM readings
WHERE outcome IN ('loaded', 'failed') AND micros > 0
WINDOW run AS (PARTITION BY run_id)
QUALIFY micros > 3 * median(micros) OVER run
