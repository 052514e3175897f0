-- Features and risk from the log alone, with the address standing in for the attacker's id.
-- uses: build_sessions build_auth_attempts build_commands
WITH attackers AS (SELECT DISTINCT src_ip AS ip_id, src_ip FROM build_sessions),
     sessions AS (SELECT src_ip AS ip_id, * EXCLUDE (src_ip) FROM build_sessions),
     auth_attempts AS (SELECT * FROM build_auth_attempts),
     commands AS (SELECT * FROM build_commands)
SELECT f.* EXCLUDE (ip_id), risk_score
FROM (${attacker_features}) f JOIN (${risk_scores}) USING (ip_id)
