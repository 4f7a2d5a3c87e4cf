SELECT dataset_id,
    IF(geometry IS NULL, 'ABSENT', coalesce(regexp_extract(wkt, '^[A-Z]+'), 'UNREADABLE')) AS geometry_type,
    count(*) AS n_rows, sum((n_vertices = 0)::INT)::BIGINT AS n_empty, max(n_vertices) AS max_vertices
FROM (
    SELECT dataset_id, geometry, try(st_astext(st_geomfromwkb(geometry))) AS wkt,
        len(regexp_extract_all(wkt, '(\(|, )(-|[0-9]|nan|inf)')) AS n_vertices
    FROM occurrences
)
GROUP BY dataset_id, geometry_type
