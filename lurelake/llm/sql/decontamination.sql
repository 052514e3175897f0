-- Every stretch of a document is compared with the benchmark's windows, by its own words.
-- Ids are taken to be unique.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE item_id IS NOT NULL
), stretches AS (
    SELECT doc_id, item_id, width, unnest(list_transform(
        generate_series(1, len(words) - width + 1),
        lambda i: {'place': i, 'stretch': array_to_string(words[i:i + width - 1], ' ')}
    ), recursive := true)
    FROM texts JOIN widths ON width BETWEEN 1 AND len(words)
    WHERE item_id IS NULL OR width = least(len(words), 10)
), hit_words AS (
    SELECT d.doc_id, w.item_id::VARCHAR AS item_id,
           unnest(range(d.place, d.place + d.width)) AS word
    FROM stretches d JOIN stretches w USING (stretch)
    WHERE d.doc_id IS NOT NULL AND w.item_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
