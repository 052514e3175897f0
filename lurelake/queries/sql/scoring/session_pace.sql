-- Each attacker's sessions, and their number per hour from its first to its last start.
SELECT ip_id, count(*) AS total_sessions,
       coalesce(round(10000 * count(*) / (date_sub('hour', min(start_time), max(start_time)) + 1))
                / 10000, 0) AS attack_frequency
FROM sessions
GROUP BY ip_id
