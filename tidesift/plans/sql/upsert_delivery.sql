SELECT record_id, source, row_seq, modified, decimalLatitude, decimalLongitude, aphiaid, individualCount, geometry
FROM records
WHERE loadable
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY modified DESC NULLS LAST, source DESC, row_seq DESC) = 1
