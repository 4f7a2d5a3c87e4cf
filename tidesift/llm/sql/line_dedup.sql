WITH lines AS (
    SELECT doc_id, place, line, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))
), windows AS (
    SELECT doc_id, place, list(trimmed) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 2 FOLLOWING) AS three
    FROM lines WHERE trimmed <> ''
), judged AS (
    SELECT doc_id, place, len(three) = 3 AND row_number() OVER (PARTITION BY three ORDER BY doc_id, place) > 1 AS is_later
    FROM windows
), covered AS (
    SELECT doc_id, place, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS is_removed
    FROM judged
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_removed IS NOT TRUE), '') AS text,
           count(is_removed) AS n_lines,
           count(*) FILTER (is_removed) AS n_lines_removed
    FROM lines LEFT JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
