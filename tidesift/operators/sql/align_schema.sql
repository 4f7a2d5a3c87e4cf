SELECT row_seq, record_id, dataset_id, scientificName, aphiaid, decimalLongitude, decimalLatitude, year, month, day,
    individualCount, locality, geometry
FROM dump
WHERE located
