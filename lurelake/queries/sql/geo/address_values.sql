-- Family and numeric value of each valid address in the table address_texts.
WITH texts AS (
    SELECT DISTINCT address,
           regexp_extract(address, '(^|:)((0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3})$', 2) AS dotted,
           list_transform(string_split(dotted, '.'), lambda x: try_cast(x AS BIGINT)) AS octets,
           CASE WHEN list_max(octets) <= 255
                THEN ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] END AS tail
    FROM address_texts
), sides AS (
    SELECT address,
           list_transform(
               string_split(
                   if(tail IS NULL, address,
                      left(address, -length(dotted))
                      || printf('%x:%x', tail // 65536, tail % 65536)),
                   '::'),
               lambda side: if(side = '', [], string_split(side, ':'))) AS halves
    FROM texts
    WHERE contains(address, ':')
), expanded AS (
    SELECT address,
           CASE WHEN len(halves) = 1 THEN halves[1]
                WHEN len(halves) = 2 AND len(flatten(halves)) < 8
                THEN halves[1] || repeat(['0'], 8 - len(flatten(halves))) || halves[2] END AS words
    FROM sides
)
SELECT address, 4 AS ip_version, tail::UHUGEINT AS value
FROM texts
WHERE address = dotted AND tail IS NOT NULL
UNION ALL
SELECT address, 6,
       list_reduce(
           list_transform(words, lambda word: try_cast('0x' || word AS USMALLINT)::UHUGEINT),
           lambda total, word: total * 65536::UHUGEINT + word)
FROM expanded
WHERE regexp_full_match(array_to_string(words, ':'), '[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){7}')
