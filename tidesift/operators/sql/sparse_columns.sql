SELECT column_name, null_ratio FROM pruned_columns
