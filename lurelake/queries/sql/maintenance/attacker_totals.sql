-- uses: session_details
SELECT src_ip, a.country, last_seen, count(session_id) AS sessions,
       count(end_time) AS closed_sessions,
       coalesce(sum(duration_seconds), 0)::BIGINT AS total_duration,
       coalesce(sum(attempts), 0)::BIGINT AS attempts,
       coalesce(sum(commands), 0)::BIGINT AS commands
FROM attackers a LEFT JOIN session_details USING (src_ip)
GROUP BY src_ip, a.country, last_seen
