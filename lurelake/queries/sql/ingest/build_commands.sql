-- uses: log_events
SELECT session_id, event_time, arg_min(coalesce(e.input_text, ''), seq) AS input_text
FROM log_events e
WHERE kind = 'command'
GROUP BY session_id, event_time, left(coalesce(e.input_text, ''), 255)
