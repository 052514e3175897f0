-- uses: log_events
SELECT DISTINCT session_id, event_time,
       left(coalesce(username, ''), 100) AS username,
       left(coalesce(password, ''), 255) AS password,
       kind = 'login_success' AS is_success
FROM log_events
WHERE kind IN ('login_failed', 'login_success')
