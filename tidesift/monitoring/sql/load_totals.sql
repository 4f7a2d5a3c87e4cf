SELECT run_id, count(*) AS n_chunks, count(*) FILTER (outcome = 'loaded') AS n_loaded,
    count(*) FILTER (outcome = 'failed') AS n_failed, count(*) FILTER (outcome = 'misaligned') AS n_misaligned,
    count(*) FILTER (outcome = 'empty') AS n_empty, sum(rows_added)::BIGINT AS rows_loaded,
    coalesce(sum(rows_processed) FILTER (outcome IN ('failed', 'misaligned')), 0)::BIGINT AS rows_quarantined
FROM readings
GROUP BY run_id
