SELECT date_trunc('hour', event_time) AS hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, username) AS row_no,
       username, count(*) AS attempts
FROM auth_attempts
GROUP BY hour_start, username
QUALIFY row_no <= 10
