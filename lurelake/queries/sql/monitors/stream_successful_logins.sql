SELECT time_bucket(INTERVAL 10 SECONDS, event_time) - to_seconds(lag) AS window_start,
       window_start + INTERVAL 5 MINUTES AS window_end, count(*) AS successful_logins
FROM (SELECT event_time, unnest(range(0, 300, 10)) AS lag FROM auth_attempts WHERE is_success)
GROUP BY window_start
