-- Every log line with its fields, its time and its outcome.
WITH objects AS (
    SELECT seq, file_name,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS object
    FROM log_lines
), fields AS (
    SELECT seq, file_name, object IS NOT NULL AS is_object,
           object ->> 'eventid' AS eventid,
           object ->> 'session' AS session_id,
           object ->> 'src_ip' AS src_ip,
           object ->> 'timestamp' AS raw_timestamp,
           object ->> 'username' AS username,
           object ->> 'password' AS password,
           object ->> 'input' AS input_text,
           object ->> 'duration' AS duration_text,
           json_exists(object, '$.duration') AS has_duration,
           replace(split_part(object ->> 'timestamp', '.', 1), 'Z', '') AS time_text
    FROM objects
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(duration_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(duration_text AS DOUBLE) END AS duration,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?')
                THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%S') END AS event_time
    FROM fields
)
SELECT *,
       if(has_duration, try_cast(round(duration) AS INTEGER), 0) AS logged_seconds,
       CASE WHEN NOT is_object THEN 'malformed'
            WHEN coalesce(eventid, '') = '' OR coalesce(session_id, '') = ''
                 OR coalesce(src_ip, '') = '' OR event_time IS NULL THEN 'invalid'
            WHEN eventid = 'honeypot.session.connect' THEN 'connect'
            WHEN eventid = 'honeypot.login.failed' THEN 'login_failed'
            WHEN eventid = 'honeypot.login.success' THEN 'login_success'
            WHEN eventid = 'honeypot.command.input' THEN 'command'
            WHEN eventid = 'honeypot.session.closed' THEN 'closed'
            ELSE 'unrouted' END AS kind
FROM typed
