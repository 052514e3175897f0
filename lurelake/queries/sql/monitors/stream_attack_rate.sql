-- uses: build_sessions
SELECT time_bucket(INTERVAL 5 MINUTES, start_time) AS bucket_start, count(*) AS attacks
FROM build_sessions
GROUP BY bucket_start
