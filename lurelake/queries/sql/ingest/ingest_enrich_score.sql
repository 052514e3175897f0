-- The merged tables are keyed by address, which stands in for the ids that new attackers get.
-- uses: merge_attackers merge_sessions merge_auth_attempts merge_commands clean_geo_responses
WITH attackers AS (SELECT src_ip AS ip_id, * FROM merge_attackers),
     sessions AS (SELECT src_ip AS ip_id, * EXCLUDE (src_ip) FROM merge_sessions),
     auth_attempts AS (SELECT * FROM merge_auth_attempts),
     commands AS (SELECT * FROM merge_commands),
     candidates AS (${geo_candidates}),
     scores AS (${score_attackers_saved_model})
SELECT src_ip, coalesce(g.country, a.country) AS country, coalesce(g.isp, a.isp) AS isp,
       a.last_seen, s.risk_score, s.cluster_group
FROM attackers a
JOIN scores s USING (src_ip)
LEFT JOIN (SELECT * FROM clean_geo_responses SEMI JOIN candidates USING (src_ip)) g USING (src_ip)
