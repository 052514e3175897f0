-- Each session appears once for every pair of one of its attempts and one of its commands.
-- uses: session_pace
WITH pairs AS (
    SELECT ip_id,
           coalesce(count_if(is_success) / nullif(count(is_success), 0), 0) AS success_rate,
           coalesce(sum(duration_seconds), 0)::DECIMAL(38, 0) AS total_duration,
           count(input_text) AS total_commands,
           count(*) FILTER (start_time::TIME < TIME '07:00:00') / count(*) AS night_activity_ratio
    FROM sessions LEFT JOIN auth_attempts USING (session_id) LEFT JOIN commands USING (session_id)
    GROUP BY ip_id
)
SELECT ip_id, src_ip, total_sessions, success_rate, total_duration, total_commands,
       attack_frequency, night_activity_ratio
FROM attackers JOIN session_pace USING (ip_id) JOIN pairs USING (ip_id)
