SELECT max(n_rows) AS n_rows, count(*) FILTER (NOT is_sparse)::INT AS n_retained,
    count(*) FILTER (is_sparse)::INT AS n_sparse,
    coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (is_sparse), '') AS sparse_columns
FROM dump_profile
