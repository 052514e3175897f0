WITH activity AS (
    SELECT ip_id, start_time AS moment, true AS is_start FROM sessions WHERE start_time IS NOT NULL
    UNION ALL
    SELECT ip_id, event_time, false FROM commands JOIN sessions USING (session_id)
)
SELECT date_trunc('hour', moment) AS hour_start, src_ip AS ip_address, risk_score,
       count(*) FILTER (is_start) AS sessions_started,
       count(*) FILTER (NOT is_start) AS commands_run,
       max(moment) AS last_activity
FROM activity JOIN attackers USING (ip_id)
GROUP BY hour_start, ip_id, src_ip, risk_score
