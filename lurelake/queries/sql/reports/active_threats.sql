WITH qualifying AS (
    SELECT * FROM sessions
    WHERE start_time >= TIMESTAMP '2025-03-28 22:50:00'
       OR session_id IN (SELECT session_id FROM commands
                         WHERE event_time >= TIMESTAMP '2025-03-28 22:50:00')
), latest AS (
    SELECT ip_id, max(start_time) AS last_session_time, max(event_time) AS last_command_time
    FROM qualifying LEFT JOIN commands USING (session_id)
    GROUP BY ip_id
)
SELECT src_ip AS ip_address,
       row_number() OVER (ORDER BY risk_score DESC NULLS LAST, src_ip) AS row_no,
       country, risk_score, cluster_group, last_session_time, last_command_time
FROM attackers JOIN latest USING (ip_id)
