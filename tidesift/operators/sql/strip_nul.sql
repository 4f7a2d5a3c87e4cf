SELECT row_seq, replace(COLUMNS(* EXCLUDE (source, row_seq, license)), chr(0), '') FROM raw_texts WHERE source = 'dump'
