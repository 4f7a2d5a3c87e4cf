SELECT row_seq, record_id, IF(faulty, 'quarantine', 'target') AS destination, reject_reason, individualCount,
    nullif(replace(locality, chr(0), ''), '') AS locality
FROM dump
WHERE located
