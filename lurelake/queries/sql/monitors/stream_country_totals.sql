SELECT date_trunc('hour', start_time) AS hour_start, coalesce(country, 'Unknown') AS country,
       count(DISTINCT ip_id) AS attacker_ips, count(*) AS attack_sessions,
       (round(sum(risk_score * 100) / count(risk_score)) / 100)::DECIMAL(5, 2) AS avg_risk
FROM sessions JOIN attackers USING (ip_id)
WHERE start_time IS NOT NULL
GROUP BY ALL
