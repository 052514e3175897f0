-- uses: build_auth_attempts
SELECT attempt_id AS stored_id, session_id, event_time, username, password, is_success
FROM auth_attempts
UNION ALL
SELECT NULL, *
FROM build_auth_attempts
ANTI JOIN auth_attempts USING (session_id, event_time, username, password, is_success)
