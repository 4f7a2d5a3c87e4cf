WITH cells AS (
    SELECT column_name, cell.type, cell.text, IF(cell.type = 'BIGINT', cell.text, NULL) AS whole
    FROM (
        UNPIVOT (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM dump WHERE located)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
),
cleaned_columns AS (SELECT column_name, column_type AS cleaned_type FROM (DESCRIBE FROM dump))
SELECT 'occurrence_fitted' AS table_name, column_name, place::INT AS ordinal_position,
    CASE cleaned_type
        WHEN 'BIGINT' THEN CASE count(whole)
            WHEN count(TRY_CAST(whole AS SMALLINT)) THEN 'smallint'
            WHEN count(TRY_CAST(whole AS INTEGER)) THEN 'integer'
            ELSE 'bigint'
        END
        WHEN 'VARCHAR' THEN 'character varying'
        WHEN 'DOUBLE' THEN 'double precision'
        WHEN 'FLOAT' THEN 'real'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'BLOB' THEN 'bytea'
        WHEN 'TIMESTAMP' THEN 'timestamp without time zone'
        ELSE 'text'
    END AS data_type,
    IF(cleaned_type = 'VARCHAR', greatest(max(length(text)), 1), NULL)::INT AS character_maximum_length,
    IF(count(type) = count(text) FILTER ((type, text) NOT IN (('VARCHAR', ''), ('DOUBLE', 'nan'), ('FLOAT', 'nan'))),
        'NO', 'YES') AS is_nullable
FROM dump_columns JOIN cleaned_columns USING (column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name, place, cleaned_type
