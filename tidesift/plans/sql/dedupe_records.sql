SELECT record_id, row_seq, dataset_id, modified, individualCount, count(*) OVER (PARTITION BY record_id) AS n_copies
FROM occurrences
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY modified DESC NULLS LAST, row_seq DESC) = 1
