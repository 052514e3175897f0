-- uses: session_pace
WITH logins AS (
    SELECT ip_id, count_if(is_success) / count(*) AS rate
    FROM sessions JOIN auth_attempts USING (session_id) GROUP BY ip_id
), typed AS (
    SELECT ip_id, count(*) AS lines FROM sessions JOIN commands USING (session_id) GROUP BY ip_id
), stays AS (
    SELECT ip_id, coalesce(sum(duration_seconds), 0)::BIGINT AS total_duration,
           count(*) FILTER (start_time::TIME < TIME '07:00:00') / count(*) AS night_activity_ratio
    FROM sessions GROUP BY ip_id
)
SELECT ip_id, src_ip, total_sessions, coalesce(rate, 0) AS success_rate, total_duration,
       coalesce(lines, 0) AS total_commands, attack_frequency, night_activity_ratio
FROM attackers JOIN session_pace USING (ip_id) JOIN stays USING (ip_id)
LEFT JOIN logins USING (ip_id) LEFT JOIN typed USING (ip_id)
