-- uses: last_hour_sessions
SELECT row_number() OVER (ORDER BY risk_score DESC NULLS LAST, count(*) DESC, src_ip) AS row_no,
       src_ip, risk_score AS ml_risk_score, count(*) AS attack_count, cluster_group,
       coalesce(a.country, 'Unknown') AS country
FROM attackers a JOIN last_hour_sessions USING (ip_id)
GROUP BY ip_id, src_ip, risk_score, cluster_group, a.country
QUALIFY row_no <= 10
