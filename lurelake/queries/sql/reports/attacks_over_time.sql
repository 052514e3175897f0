-- uses: last_hour_sessions
SELECT time_bucket(INTERVAL 5 MINUTES, start_time) AS bucket_start, count(*) AS attacks
FROM last_hour_sessions
GROUP BY bucket_start
