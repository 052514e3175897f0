SELECT count(*) FILTER (is_success AND event_time >= TIMESTAMP '2025-03-28 23:45:00')
           AS successful_logins_last_5m
FROM auth_attempts
