WITH kept AS (FROM dump_columns ANTI JOIN pruned_columns USING (column_name)),
cells AS (
    UNPIVOT (SELECT row_seq AS of_row, {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM dump
        WHERE located)
    ON COLUMNS(* EXCLUDE of_row) INTO NAME column_name VALUE cell
),
faulty_rows AS (
    SELECT of_row FROM cells SEMI JOIN kept USING (column_name)
    WHERE cell.type = 'VARCHAR' AND contains(cell.text, chr(0))
    UNION
    SELECT row_seq FROM number_cells SEMI JOIN kept USING (column_name) WHERE source = 'dump' AND state = 'unfit'
)
SELECT column_name, row_number() OVER (ORDER BY place)::INT AS position, count(of_row) AS n_rows,
    count(cell.text) FILTER ((cell.type, cell.text) NOT IN (('VARCHAR', ''), ('DOUBLE', 'nan'), ('FLOAT', 'nan')))
        AS n_filled
FROM kept LEFT JOIN (FROM cells ANTI JOIN faulty_rows USING (of_row)) USING (column_name)
GROUP BY column_name, place
