-- uses: build_auth_attempts build_sessions log_countries
SELECT session_id, event_time, username, password, if(is_success, 'success', 'failed') AS result,
       src_ip, country
FROM build_auth_attempts JOIN build_sessions USING (session_id) JOIN log_countries USING (src_ip)
