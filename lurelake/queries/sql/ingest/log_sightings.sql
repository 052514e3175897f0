-- When the log first and last names each address.
-- uses: log_events
SELECT src_ip, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM log_events
GROUP BY src_ip
