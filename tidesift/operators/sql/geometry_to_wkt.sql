SELECT source, row_seq, geometry AS wkt FROM records
