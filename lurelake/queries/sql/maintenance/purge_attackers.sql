WITH stale AS (SELECT * FROM attackers WHERE last_seen < TIMESTAMP '2025-03-08 00:00:00'),
     theirs AS (SELECT * FROM sessions SEMI JOIN stale USING (ip_id))
SELECT 'attackers' AS table_name, ip_id::VARCHAR AS row_key
FROM attackers ANTI JOIN stale USING (ip_id)
UNION ALL
SELECT 'sessions', session_id FROM sessions ANTI JOIN theirs USING (session_id)
UNION ALL
SELECT 'auth_attempts', attempt_id::VARCHAR FROM auth_attempts ANTI JOIN theirs USING (session_id)
UNION ALL
SELECT 'commands', cmd_id::VARCHAR FROM commands ANTI JOIN theirs USING (session_id)
UNION ALL
SELECT 'attacker_geolocation', src_ip FROM attacker_geolocation ANTI JOIN stale USING (src_ip)
