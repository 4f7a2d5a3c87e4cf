WITH states AS (
    SELECT run_id, chunk_id,
        CASE
            WHEN outcome IN ('failed', 'misaligned') THEN 'quarantined'
            WHEN outcome IN ('loaded', 'empty') THEN 'done'
            ELSE 'unknown'
        END AS state,
        chunk_id - row_number() OVER (PARTITION BY run_id, state ORDER BY chunk_id) AS stretch
    FROM (SELECT run_id, unnest(range(max(chunk_id) + 1)) AS chunk_id FROM readings GROUP BY run_id)
    LEFT JOIN readings USING (run_id, chunk_id)
)
SELECT run_id, min(chunk_id) AS first_chunk_id, max(chunk_id) AS last_chunk_id, state, count(*) AS n_chunks
FROM states
WHERE state <> 'done'
GROUP BY run_id, state, stretch
