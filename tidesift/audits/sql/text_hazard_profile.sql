SELECT column_name, count(text) AS n_filled, count(*) FILTER (text = '') AS n_empty,
    count(*) FILTER (regexp_matches(text, '[\r\n]')) AS n_line_break,
    count(*) FILTER (regexp_matches(text, '\t')) AS n_tab, count(*) FILTER (regexp_matches(text, '"')) AS n_quote,
    count(*) FILTER (regexp_matches(text, '\x00')) AS n_nul,
    count(*) FILTER (regexp_matches(text, '[^\x00-\x7f]')) AS n_non_ascii, max(length(text)) AS max_length
FROM dump_columns
LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM occurrences) ON COLUMNS(*) INTO NAME column_name VALUE text)
    USING (column_name)
WHERE column_type = 'VARCHAR'
GROUP BY column_name
