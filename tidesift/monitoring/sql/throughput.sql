SELECT run_id, chunk_id, IF(seconds <= 0, 0, rows_processed / seconds) AS rows_per_second FROM readings
