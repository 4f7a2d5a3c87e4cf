SELECT row_seq, record_id, decimalLatitude, decimalLongitude
FROM occurrences
WHERE NOT isnan(decimalLatitude) AND NOT isnan(decimalLongitude)
