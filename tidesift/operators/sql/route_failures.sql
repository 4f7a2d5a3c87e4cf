SELECT row_seq, IF(chunk_fails, chunk_id, NULL) AS chunk_id,
    IF(chunk_fails, coalesce(reject_reason, 'held_back'), NULL) AS reject_reason
FROM dump
WHERE located
