-- uses: attacker_features
WITH logs AS (
    SELECT *, ln(1 + total_sessions) - min(ln(1 + total_sessions)) OVER () AS s,
              ln(1 + total_commands) - min(ln(1 + total_commands)) OVER () AS c
    FROM attacker_features
)
SELECT ip_id, src_ip,
       coalesce(s / nullif(max(s) OVER (), 0), 0) AS session_score,
       coalesce(c / nullif(max(c) OVER (), 0), 0) AS command_score,
       success_rate,
       (round_even((0.4 * session_score + 0.3 * command_score + 0.3 * success_rate) * 100 * 100, 0)
        / 100)::DECIMAL(5, 2) AS risk_score
FROM logs
