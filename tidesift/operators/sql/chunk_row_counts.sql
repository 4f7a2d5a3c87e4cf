SELECT chunk_id, min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq, count(*) AS rows_read,
    count(*) FILTER (located) AS rows_processed, NOT bool_or(located) AS skipped
FROM dump
GROUP BY chunk_id
