SELECT dataset_id, IF(chunk_fails, 'quarantined', 'loaded') AS verdict, count(*) AS n_rows, min(row_seq) AS first_row_seq
FROM dump
WHERE located
GROUP BY dataset_id, verdict
