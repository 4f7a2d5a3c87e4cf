WITH RECURSIVE failed AS (
    SELECT chunk_id, row_seq, faulty, row_number() OVER (PARTITION BY chunk_id ORDER BY row_seq) AS nth
    FROM dump
    WHERE located AND chunk_fails
),
pieces AS (
    SELECT chunk_id, 1::BIGINT AS start, count(*) AS n_rows, 0 AS depth FROM failed GROUP BY chunk_id
    UNION ALL
    SELECT chunk_id, unnest([start, start + (n_rows + 1) // 2]), unnest([(n_rows + 1) // 2, n_rows // 2]), depth + 1
    FROM pieces
    WHERE n_rows > 1 AND EXISTS (
        FROM failed WHERE faulty AND failed.chunk_id = pieces.chunk_id AND nth >= start AND nth < start + n_rows
    )
)
SELECT pieces.chunk_id, min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq, n_rows, depth,
    IF(bool_or(faulty), 'rejected', 'rescued') AS outcome
FROM pieces JOIN failed ON failed.chunk_id = pieces.chunk_id AND nth >= start AND nth < start + n_rows
GROUP BY pieces.chunk_id, start, n_rows, depth
HAVING n_rows = 1 OR NOT bool_or(faulty)
