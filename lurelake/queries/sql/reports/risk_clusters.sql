-- uses: last_hour_sessions
WITH totals AS (
    SELECT cluster_group, count(*) AS attacker_ips,
           sum((SELECT count(*) FROM last_hour_sessions s WHERE s.ip_id = a.ip_id))::BIGINT
               AS sessions,
           sum(risk_score * 100) / count(risk_score) AS mean_cents, max(risk_score) AS max_risk
    FROM attackers a
    WHERE cluster_group IS NOT NULL
    GROUP BY cluster_group
)
SELECT row_number() OVER (ORDER BY round(mean_cents) DESC NULLS LAST, attacker_ips DESC,
                                   cluster_group) AS row_no,
       if(cluster_group = -1, 'New / not clustered', 'Cluster ' || cluster_group) AS cluster,
       CASE WHEN cluster_group = -1 OR coalesce(mean_cents, 0) <= 0 THEN 'Unprocessed'
            WHEN mean_cents < 2000 THEN 'Low'
            WHEN mean_cents < 5000 THEN 'Medium'
            ELSE 'High' END AS risk_level,
       attacker_ips, sessions, (round(mean_cents) / 100)::DECIMAL(5, 2) AS avg_risk, max_risk
FROM totals
QUALIFY row_no <= 10
