SELECT column_name, count(*) FILTER (state = 'missing') AS n_missing, count(*) FILTER (state = 'whole') AS n_whole,
    count(*) FILTER (state = 'unfit') AS n_unfit, count(*) FILTER (state = 'junk') AS n_junk,
    min(whole) AS min_value, max(whole) AS max_value,
    first(text ORDER BY n_alike DESC, text) FILTER (state = 'junk') AS top_junk
FROM dump_columns
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY column_name, text) AS n_alike FROM number_cells WHERE source = 'dump')
    USING (column_name)
WHERE regexp_full_match(column_name, '[a-z]+id|year|month|day|individualCount')
GROUP BY column_name
