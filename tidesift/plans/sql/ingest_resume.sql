SELECT chunk_id, count(*) FILTER (NOT chunk_fails) AS rows_loaded, count(*) FILTER (chunk_fails) AS rows_quarantined,
    count(*) AS distinct_rows, 1::BIGINT AS metrics_rows
FROM dump
WHERE located
GROUP BY chunk_id
