SELECT row_seq, record_id, chunk_id FROM occurrences JOIN places USING (row_seq)
