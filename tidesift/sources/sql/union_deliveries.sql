SELECT source, row_seq, record_id, decimalLatitude, decimalLongitude, aphiaid, year, individualCount, geometry,
    raw_texts.lifeStage, raw_texts.license, shoredistance
FROM records JOIN raw_texts USING (source, row_seq)
