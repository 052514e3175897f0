-- uses: decoded_lines
SELECT seq, file_name, line,
       CASE WHEN kind = 'malformed' THEN 'not one object'
            WHEN coalesce(eventid, '') = '' THEN 'no eventid'
            WHEN coalesce(session_id, '') = '' THEN 'no session'
            WHEN coalesce(src_ip, '') = '' THEN 'no src_ip'
            WHEN coalesce(raw_timestamp, '') = '' THEN 'no timestamp'
            ELSE 'bad timestamp' END AS reason
FROM decoded_lines JOIN log_lines USING (seq, file_name)
WHERE kind IN ('malformed', 'invalid')
