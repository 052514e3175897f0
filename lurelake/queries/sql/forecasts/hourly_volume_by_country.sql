WITH series_attempts AS (
    SELECT coalesce(country, 'Unknown') AS series, event_time,
           TIMESTAMP '2025-03-28 23:00:00' AS now_hour
    FROM auth_attempts JOIN sessions USING (session_id) JOIN attackers USING (ip_id)
)
SELECT series AS country, hour_start, attack_volume FROM (${dense_series})
