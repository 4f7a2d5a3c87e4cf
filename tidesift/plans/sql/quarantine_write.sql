SELECT row_seq, reject_reason, nullif(replace(locality, chr(0), ''), '') AS locality,
    nullif(replace(occurrenceRemarks, chr(0), ''), '') AS occurrenceRemarks, IF(isnan(depth), NULL, depth) AS depth
FROM dump
WHERE located AND faulty
