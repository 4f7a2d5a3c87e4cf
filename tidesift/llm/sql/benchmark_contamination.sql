WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, width, words[place : place + width - 1] AS words
    FROM (SELECT *, least(len(words), 13) AS width, unnest(range(1, len(words) - least(len(words), 13) + 2)) AS place
          FROM texts WHERE is_item AND len(words) > 0)
), ahead AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING) AS words
    FROM (SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE NOT is_item)
), document_windows AS (
    SELECT doc_id, place, words[1 : width] AS words
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width FROM ahead)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT CAST(item_id AS VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM document_windows JOIN item_windows USING (words))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits ON hits.doc_id = texts.id WHERE NOT is_item
