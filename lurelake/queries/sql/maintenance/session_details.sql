SELECT session_id, src_ip, country, start_time, end_time, duration_seconds,
       (SELECT count(*) FROM auth_attempts a WHERE a.session_id = s.session_id) AS attempts,
       (SELECT count(*) FROM commands c WHERE c.session_id = s.session_id) AS commands
FROM sessions s LEFT JOIN attackers USING (ip_id)
