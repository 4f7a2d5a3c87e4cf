WITH widths AS (
    SELECT file_name, line_no,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN len(string_split(regexp_replace(line, '"[^"]*"', '', 'g'), ','))::INT END AS width,
        max(width) FILTER (line_no = 0) OVER (PARTITION BY file_name) AS n_columns,
        regexp_extract(file_name, '^failed_chunk_(\d+)_(\d{8}_\d{6})\.csv$', ['chunk', 'stamp']) AS name,
        try_strptime(name['stamp'], '%Y%m%d_%H%M%S') AS saved_at
    FROM failed_chunk_lines
)
SELECT file_name, IF(saved_at IS NULL, NULL, TRY_CAST(name['chunk'] AS BIGINT)) AS chunk_id, saved_at, n_columns,
    count(*) FILTER (line_no <> 0 AND width = n_columns) AS n_records,
    count(*) FILTER (line_no <> 0) - n_records AS n_malformed
FROM widths
GROUP BY file_name, chunk_id, saved_at, n_columns
