-- uses: build_sessions
SELECT session_id,
       if(s.session_id IS NULL, l.src_ip, a.src_ip) AS src_ip,
       if(s.session_id IS NULL, l.start_time, s.start_time) AS start_time,
       coalesce(l.end_time, s.end_time) AS end_time,
       if(l.end_time IS NULL, s.duration_seconds, l.duration_seconds) AS duration_seconds,
       CASE WHEN s.session_id IS NULL THEN 'inserted'
            WHEN l.end_time IS NULL THEN 'unchanged'
            WHEN l.end_time IS DISTINCT FROM s.end_time
                 OR l.duration_seconds IS DISTINCT FROM s.duration_seconds THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM sessions s
LEFT JOIN attackers a USING (ip_id)
FULL JOIN build_sessions l USING (session_id)
