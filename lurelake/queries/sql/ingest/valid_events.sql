-- uses: log_events
SELECT seq, kind, session_id, src_ip, event_time FROM log_events
