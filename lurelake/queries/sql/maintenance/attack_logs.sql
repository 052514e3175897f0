SELECT event_time, src_ip, username, password
FROM auth_attempts JOIN sessions USING (session_id) JOIN attackers USING (ip_id)
