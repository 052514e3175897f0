-- Case and accent folding stands in for the Unicode collation. Stored rows come before all events.
-- uses: log_events
WITH arrivals AS (
    SELECT 'auth_attempts' AS table_name, attempt_id AS stored_id, session_id, event_time, username,
           password, is_success, NULL::VARCHAR AS input_text, NULL::BIGINT AS seq
    FROM auth_attempts
    UNION ALL
    SELECT 'commands', cmd_id, session_id, event_time, NULL, NULL, NULL, input_text, NULL
    FROM commands
    UNION ALL
    SELECT 'auth_attempts', NULL, session_id, event_time, left(coalesce(username, ''), 100),
           left(coalesce(password, ''), 255), kind = 'login_success', NULL, seq
    FROM log_events WHERE kind IN ('login_failed', 'login_success')
    UNION ALL
    SELECT 'commands', NULL, session_id, event_time, NULL, NULL, NULL, coalesce(input_text, ''), seq
    FROM log_events WHERE kind = 'command'
)
SELECT * EXCLUDE (seq)
FROM arrivals
QUALIFY stored_id IS NOT NULL OR 1 = row_number() OVER (
    PARTITION BY table_name, session_id, event_time, is_success, strip_accents(lower(username)),
                 strip_accents(lower(password)), strip_accents(lower(left(input_text, 255)))
    ORDER BY seq NULLS FIRST
)
