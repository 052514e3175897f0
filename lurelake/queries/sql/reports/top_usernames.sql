SELECT row_number() OVER (ORDER BY count(*) DESC, username) AS row_no,
       username, count(*) AS attempts
FROM auth_attempts
WHERE event_time BETWEEN TIMESTAMP '2025-03-28 22:50:00' AND TIMESTAMP '2025-03-28 23:50:00'
GROUP BY username
QUALIFY row_no <= 10
