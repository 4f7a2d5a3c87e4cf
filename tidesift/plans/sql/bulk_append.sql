SELECT record_id, modified, decimalLatitude, decimalLongitude, aphiaid, year, individualCount, geometry
FROM records
WHERE loadable
