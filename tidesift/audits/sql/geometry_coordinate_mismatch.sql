SELECT row_seq, dataset_id, decimalLatitude, decimalLongitude,
    TRY_CAST(regexp_extract(geometry, '^POINT[ ZM]*\((\S+) ([^ )]+)', 1) AS DOUBLE) AS point_x,
    TRY_CAST(regexp_extract(geometry, '^POINT[ ZM]*\((\S+) ([^ )]+)', 2) AS DOUBLE) AS point_y,
    abs(point_x - decimalLatitude) <= 1e-6 AND abs(point_y - decimalLongitude) <= 1e-6 AS swapped
FROM dump
WHERE located AND isfinite(point_x) AND isfinite(point_y)
    AND (abs(point_x - decimalLongitude) > 1e-6 OR abs(point_y - decimalLatitude) > 1e-6)
