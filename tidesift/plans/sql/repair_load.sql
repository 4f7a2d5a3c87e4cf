SELECT row_seq, IF(faulty OR verdict = 'quarantined', 'quarantine', 'target') AS destination,
    verdict NOT IN ('loaded', 'quarantined') AS repaired, archive.* EXCLUDE (row_seq, chunk_id, located, faulty)
FROM archive JOIN archive_verdicts USING (row_seq)
WHERE located
