-- Every pair of documents with a common shingle is compared, by the shingles' own words.
-- Ids are taken to be unique.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        generate_series(1, greatest(len(words) - 3, 1)),
        lambda place: array_to_string(words[place:place + 3], ' '))) AS members
    FROM texts WHERE len(words) > 0
), shingles AS (
    SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, coalesce(len(members), 0) AS n_shingles, min(origin) AS component_id
FROM reached LEFT JOIN sets USING (doc_id) GROUP BY ALL
