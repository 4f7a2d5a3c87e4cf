SELECT row_seq, IF(isnan(decimalLatitude), NULL, decimalLatitude) AS decimalLatitude,
    IF(isnan(decimalLongitude), NULL, decimalLongitude) AS decimalLongitude,
    IF(isnan(depth), NULL, depth) AS depth, IF(isnan(sst), NULL, sst) AS sst
FROM occurrences
