SELECT chunk_id, row_number() OVER (PARTITION BY chunk_id ORDER BY row_seq)::INT AS position, row_seq, record_id,
    scientificName, individualCount, min(row_seq) FILTER (faulty) OVER (PARTITION BY chunk_id) AS first_faulty_row_seq
FROM dump
WHERE located AND chunk_fails
QUALIFY position <= 3
