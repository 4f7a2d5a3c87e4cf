SELECT row_seq, decimalLatitude, decimalLongitude FROM occurrences
