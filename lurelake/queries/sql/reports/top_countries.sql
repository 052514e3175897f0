-- uses: last_hour_sessions
WITH totals AS (
    SELECT coalesce(country, 'Unknown') AS country, count(DISTINCT ip_id) AS attacker_ips,
           count(*) AS attack_sessions,
           (round(sum(risk_score * 100) / count(risk_score)) / 100)::DECIMAL(5, 2) AS avg_risk
    FROM last_hour_sessions JOIN attackers USING (ip_id)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY attack_sessions DESC, attacker_ips DESC, country) AS row_no, *
FROM totals
QUALIFY row_no <= 10
