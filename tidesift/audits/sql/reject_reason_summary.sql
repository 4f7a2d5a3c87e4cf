SELECT dataset_id, column_name, reason, count(*) AS n_rows, min(row_seq) AS first_row_seq
FROM (
    SELECT source, row_seq, column_name, 'unfit_integer' AS reason FROM number_cells WHERE state = 'unfit'
    UNION ALL
    SELECT source, row_seq, column_name, 'nul_character'
    FROM (UNPIVOT raw_texts ON COLUMNS(* EXCLUDE (source, row_seq)) INTO NAME column_name VALUE text)
    WHERE contains(text, chr(0))
)
JOIN dump USING (source, row_seq)
WHERE located
GROUP BY dataset_id, column_name, reason
