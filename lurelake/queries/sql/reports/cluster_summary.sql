SELECT cluster_group, row_number() OVER (ORDER BY cluster_group) AS row_no,
       count(*) AS attacker_count, sum(risk_score)::DOUBLE / count(risk_score) AS avg_risk,
       count(*) / (SELECT count(cluster_group) FROM attackers) AS attacker_share
FROM attackers
WHERE cluster_group IS NOT NULL
GROUP BY cluster_group
