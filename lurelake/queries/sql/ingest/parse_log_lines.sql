-- uses: decoded_lines
SELECT seq, eventid, session_id, src_ip, raw_timestamp, username, password, input_text, duration
FROM decoded_lines
WHERE is_object
