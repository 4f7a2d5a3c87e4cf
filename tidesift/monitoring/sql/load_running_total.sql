SELECT run_id, chunk_id, outcome, rows_processed,
    sum(rows_added) OVER (PARTITION BY run_id ORDER BY chunk_id)::BIGINT AS total_so_far
FROM readings
WHERE outcome IN ('loaded', 'failed')
