SELECT column_name, place::INT AS position,
    CASE
        WHEN regexp_full_match(column_name, '[a-z]+id|year|month|day|individualCount') THEN 'bigint'
        WHEN column_name = 'geometry' OR column_type = 'VARCHAR' THEN 'string'
        WHEN column_type LIKE '%[]' THEN 'array'
        WHEN column_type = 'BLOB' THEN 'binary'
        WHEN column_type = 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(regexp_extract(column_type, '\w+'))
    END AS data_type,
    0::BIGINT AS n_rows
FROM dump_columns
