SELECT of_dataset AS dataset_id, column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
    n_missing / n_rows AS null_ratio,
    IF(column_name IN (SELECT column_name FROM pruned_columns), n_rows - n_missing, 0) AS values_lost
FROM dump_cells
GROUP BY of_dataset, column_name
