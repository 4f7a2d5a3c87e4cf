SELECT nth // 10000 AS chunk_id, min(nth) AS first_position, max(nth) AS last_position, count(*) AS rows_read,
    count(*) FILTER (NOT isnan(decimalLatitude) AND NOT isnan(decimalLongitude)) AS rows_processed,
    rows_processed = 0 AS skipped
FROM (SELECT decimalLatitude, decimalLongitude, row_number() OVER () - 1 AS nth FROM occurrences)
GROUP BY chunk_id
