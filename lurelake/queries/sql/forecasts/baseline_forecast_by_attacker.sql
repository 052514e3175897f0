WITH series_attempts AS (
         SELECT ip_id AS series, event_time, TIMESTAMP '2025-03-28 23:00:00' AS now_hour
         FROM auth_attempts JOIN sessions USING (session_id) JOIN attackers USING (ip_id)
     ),
     dense AS (${dense_series})
SELECT series AS ip_id, horizon_hours, hour_target,
       if(expected_volume < 1e-9, 0, expected_volume) AS expected_volume
FROM (${dense_forecast})
