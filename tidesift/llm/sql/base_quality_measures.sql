WITH texts AS (
    SELECT doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), repeats AS (
    SELECT doc_id, count(*) FILTER (is_covered) AS n_repeat_words
    FROM (SELECT doc_id, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS is_covered
          FROM (SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, five) > 1 AS is_repeated FROM windows))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       len(words) < 10 OR 100 * repeats.n_repeat_words > 20 * len(words) AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
