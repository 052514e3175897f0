-- The sessions that started in the dashboard's range.
SELECT * FROM sessions
WHERE start_time BETWEEN TIMESTAMP '2025-03-28 22:50:00' AND TIMESTAMP '2025-03-28 23:50:00'
