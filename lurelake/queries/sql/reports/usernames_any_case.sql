-- Case and accent folding stands in for the Unicode collation, which also equates a few ligatures.
WITH spelled AS (
    SELECT username AS spelling, count(*) AS tries, count(*) FILTER (is_success) AS hits
    FROM auth_attempts
    GROUP BY username
)
SELECT first(spelling ORDER BY tries DESC, spelling) AS username, count(*) AS spellings,
       sum(tries)::BIGINT AS attempts, sum(hits)::BIGINT AS successes
FROM spelled
GROUP BY strip_accents(lower(spelling))
