-- uses: decoded_lines
SELECT file_name,
       count(*) AS lines,
       count(*) FILTER (kind NOT IN ('unrouted', 'invalid', 'malformed')) AS routed,
       count(*) FILTER (kind = 'unrouted') AS unrouted,
       count(*) FILTER (kind = 'invalid') AS invalid,
       count(*) FILTER (kind = 'malformed') AS malformed,
       min(event_time) FILTER (kind NOT IN ('invalid', 'malformed')) AS first_event,
       max(event_time) FILTER (kind NOT IN ('invalid', 'malformed')) AS last_event
FROM decoded_lines
GROUP BY file_name
