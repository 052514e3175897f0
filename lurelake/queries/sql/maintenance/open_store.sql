-- uses: attack_logs ip_geolocation
SELECT 'attackers' AS object_name, count(*) AS row_count, 0::BIGINT AS unlinked_rows,
       0::BIGINT AS repeated_rows, max(last_seen) AS newest
FROM attackers
UNION ALL
SELECT 'sessions', count(*), (SELECT count(*) FROM sessions ANTI JOIN attackers USING (ip_id)), 0,
       max(start_time)
FROM sessions
UNION ALL
SELECT 'auth_attempts', count(*),
       (SELECT count(*) FROM auth_attempts ANTI JOIN sessions USING (session_id)),
       count(session_id) - count(DISTINCT (session_id, event_time, username, password, is_success))
                           FILTER (session_id IS NOT NULL),
       max(event_time)
FROM auth_attempts
UNION ALL
SELECT 'commands', count(*), (SELECT count(*) FROM commands ANTI JOIN sessions USING (session_id)),
       count(session_id) - count(DISTINCT (session_id, event_time, left(input_text, 255)))
                           FILTER (session_id IS NOT NULL),
       max(event_time)
FROM commands
UNION ALL
SELECT 'attacker_geolocation', count(*),
       (SELECT count(*) FROM attacker_geolocation ANTI JOIN attackers USING (src_ip)), 0,
       max(updated_at)
FROM attacker_geolocation
UNION ALL SELECT 'predictions', count(*), 0, 0, max(created_at) FROM predictions
UNION ALL SELECT 'attack_logs', count(*), 0, 0, max(event_time) FROM attack_logs
UNION ALL SELECT 'ip_geolocation', count(*), 0, 0, NULL FROM ip_geolocation
