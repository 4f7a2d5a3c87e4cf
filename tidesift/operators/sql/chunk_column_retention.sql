SELECT chunk_id, max(n_rows) AS n_rows, count(*) FILTER (NOT is_sparse)::INT AS n_retained,
    count(*) FILTER (is_sparse)::INT AS n_sparse,
    coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (is_sparse), '') AS sparse_columns
FROM (
    SELECT chunk_id, column_name, count(*) AS n_rows, 100 * count(*) FILTER (missing) > 95 * n_rows AS is_sparse
    FROM dump_cells JOIN places ON of_row = row_seq
    GROUP BY chunk_id, column_name
)
GROUP BY chunk_id
