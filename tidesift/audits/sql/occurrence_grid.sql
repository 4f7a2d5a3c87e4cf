SELECT least(floor(decimalLatitude), 89)::INT AS cell_lat, least(floor(decimalLongitude), 179)::INT AS cell_lon,
    count(*) AS n_rows, count(DISTINCT record_id) AS n_records, count(DISTINCT dataset_id) AS n_datasets,
    count(DISTINCT speciesid) AS n_species
FROM dump
WHERE abs(decimalLatitude) <= 90 AND abs(decimalLongitude) <= 180
GROUP BY cell_lat, cell_lon
