SELECT row_seq, decimalLatitude, decimalLongitude,
    array_to_string([
        IF(regexp_matches(field, '[\t"]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
        FOR field IN [
            record_id::VARCHAR, scientificName, aphiaid::VARCHAR, year::VARCHAR, individualCount::VARCHAR, locality,
            occurrenceRemarks, geometry
        ]
    ], chr(9)) AS rest_of_line
FROM dump
WHERE loadable
