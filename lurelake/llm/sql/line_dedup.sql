-- A repeated run of 40 characters or more is covered by the shortest such runs that start or end
-- at each of its lines, so it is enough to look for earlier copies of those.
-- A line with a letter or digit that occurs five times or more counts as long enough by itself.
-- Ids are taken to be unique.
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1)::INT - 1 AS line_no
    FROM documents WHERE text != ''
), weighed AS (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY line) >= 5
                        AND regexp_matches(line, '[\p{L}\p{N}]')
                   THEN 40 ELSE length(line) + 1 END AS chars
    FROM lines
), placed AS (
    SELECT *, sum(chars) OVER (PARTITION BY doc_id ORDER BY line_no) AS stop,
           stop - chars + 1 AS start
    FROM weighed
), runs AS (
    SELECT doc_id, list(line_no) OVER ahead AS numbers, list(line) OVER ahead AS run,
           sum(chars) OVER ahead AS run_chars
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY start RANGE BETWEEN CURRENT ROW AND 39 FOLLOWING)
    UNION
    SELECT doc_id, list(line_no) OVER behind, list(line) OVER behind, sum(chars) OVER behind
    FROM placed
    WINDOW behind AS (PARTITION BY doc_id ORDER BY stop RANGE BETWEEN 39 PRECEDING AND CURRENT ROW)
), copies AS (
    SELECT doc_id, numbers FROM runs WHERE run_chars >= 40
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, numbers) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(numbers) AS line_no, true AS goes FROM copies
), results AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL), '') AS kept,
           list(line_no ORDER BY line_no) FILTER (goes) AS removed_lines
    FROM lines LEFT JOIN removed USING (doc_id, line_no) GROUP BY doc_id
)
SELECT doc_id, coalesce(kept, text) AS text, coalesce(removed_lines, []) AS removed_lines
FROM documents LEFT JOIN results USING (doc_id)
