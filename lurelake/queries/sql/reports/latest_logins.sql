SELECT row_number() OVER (ORDER BY event_time DESC, session_id, username, password, is_success,
                                   attempt_id) AS row_no,
       event_time, src_ip, coalesce(country, 'Unknown') AS country, username, password,
       if(is_success, 'success', 'failed') AS result
FROM auth_attempts JOIN sessions USING (session_id) JOIN attackers USING (ip_id)
WHERE event_time BETWEEN TIMESTAMP '2025-03-28 22:50:00' AND TIMESTAMP '2025-03-28 23:50:00'
QUALIFY row_no <= 20
