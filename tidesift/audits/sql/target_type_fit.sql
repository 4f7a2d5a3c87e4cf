WITH cells AS (
    SELECT column_name, cell.type, cell.text, IF(cell.type = 'BIGINT', cell.text, NULL)::BIGINT AS whole
    FROM (
        UNPIVOT (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM dump WHERE located)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
)
SELECT table_name, column_name,
    count(type) FILTER (
        is_nullable = 'NO' AND (text IS NULL OR (type, text) IN (('VARCHAR', ''), ('DOUBLE', 'nan'), ('FLOAT', 'nan')))
    ) AS n_null_refused,
    count(*) FILTER (
        (data_type = 'smallint' AND whole NOT BETWEEN -32768 AND 32767)
        OR (data_type = 'integer' AND whole NOT BETWEEN -2147483648 AND 2147483647)
    ) AS n_out_of_range,
    count(*) FILTER (type = 'VARCHAR' AND length(text) > character_maximum_length) AS n_too_long,
    n_null_refused + n_out_of_range + n_too_long = 0 AS fits
FROM catalog_columns SEMI JOIN dump_columns USING (column_name) LEFT JOIN cells USING (column_name)
GROUP BY table_name, column_name
