-- uses: log_events
WITH opens AS (
    SELECT * FROM log_events WHERE kind <> 'unrouted'
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq) = 1
), closes AS (
    SELECT * FROM log_events WHERE kind = 'closed'
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq DESC) = 1
)
SELECT session_id, opens.src_ip, opens.event_time AS start_time, closes.event_time AS end_time,
       closes.logged_seconds AS duration_seconds
FROM opens LEFT JOIN closes USING (session_id)
