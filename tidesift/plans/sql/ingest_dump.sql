SELECT row_seq, IF(chunk_fails, 'quarantine', 'target') AS destination, IF(chunk_fails, chunk_id, NULL) AS chunk_id,
    aphiaid, individualCount, nullif(replace(occurrenceRemarks, chr(0), ''), '') AS occurrenceRemarks, geometry
FROM dump
WHERE located
