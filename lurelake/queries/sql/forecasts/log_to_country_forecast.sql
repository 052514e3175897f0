-- uses: build_auth_attempts build_sessions log_countries
WITH series_attempts AS (
         SELECT country AS series, event_time, TIMESTAMP '2025-04-08 23:00:00' AS now_hour
         FROM build_auth_attempts
         JOIN build_sessions USING (session_id)
         JOIN log_countries USING (src_ip)
     ),
     dense AS (${dense_series})
SELECT series AS country, * EXCLUDE (series, expected_volume) FROM (${dense_forecast})
