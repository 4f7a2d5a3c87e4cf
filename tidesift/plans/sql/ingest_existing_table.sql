WITH target AS (SELECT * FROM catalog_columns WHERE table_name = 'occurrence_core'),
cells AS (
    UNPIVOT (SELECT chunk_id AS of_chunk, {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM dump
        WHERE located)
    ON COLUMNS(* EXCLUDE of_chunk) INTO NAME column_name VALUE cell
),
refused AS (
    SELECT of_chunk FROM cells JOIN target USING (column_name)
    WHERE contains(cell.text, chr(0))
        OR (is_nullable = 'NO' AND (coalesce(cell.text, '') = '' OR (cell.type = 'DOUBLE' AND cell.text = 'nan')))
        OR (data_type = 'smallint' AND TRY_CAST(cell.text AS BIGINT) NOT BETWEEN -32768 AND 32767)
        OR (data_type = 'integer' AND TRY_CAST(cell.text AS BIGINT) NOT BETWEEN -2147483648 AND 2147483647)
        OR length(cell.text) > character_maximum_length
    UNION
    SELECT chunk_id FROM dump WHERE located AND has_unfit_integer
),
chunks AS (
    SELECT chunk_id, count(*) AS rows_read, count(*) FILTER (located) AS n_located, chunk_id IN (FROM refused) AS fails,
        EXISTS (FROM target ANTI JOIN dump_columns USING (column_name)) AS misaligned
    FROM dump
    GROUP BY chunk_id
)
SELECT chunk_id,
    CASE WHEN n_located = 0 THEN 'empty' WHEN misaligned THEN 'misaligned' WHEN fails THEN 'failed' ELSE 'loaded' END
        AS status,
    rows_read, IF(status = 'loaded', n_located, 0) AS rows_loaded, n_located - rows_loaded AS rows_quarantined
FROM chunks
