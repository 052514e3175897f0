-- uses: risk_scores capped_features
WITH distances AS (
    SELECT ip_id, cluster_group,
           ((total_sessions - mean_total_sessions) / coalesce(nullif(scale_total_sessions, 0), 1)
            - center_total_sessions) ^ 2
         + ((success_rate - mean_success_rate) / coalesce(nullif(scale_success_rate, 0), 1)
            - center_success_rate) ^ 2
         + ((total_duration - mean_total_duration) / coalesce(nullif(scale_total_duration, 0), 1)
            - center_total_duration) ^ 2
         + ((total_commands - mean_total_commands) / coalesce(nullif(scale_total_commands, 0), 1)
            - center_total_commands) ^ 2
         + ((attack_frequency - mean_attack_frequency)
            / coalesce(nullif(scale_attack_frequency, 0), 1) - center_attack_frequency) ^ 2
         + ((night_activity_ratio - mean_night_activity_ratio)
            / coalesce(nullif(scale_night_activity_ratio, 0), 1) - center_night_activity_ratio) ^ 2
           AS distance
    FROM capped_features, cluster_model
    WHERE (SELECT count(*) FROM capped_features) >= 2
    QUALIFY row_number() OVER (PARTITION BY ip_id ORDER BY distance, cluster_group) = 1
)
SELECT ip_id, a.src_ip, d.ip_id IS NOT NULL AS scored,
       coalesce(r.risk_score, a.risk_score) AS risk_score,
       coalesce(d.cluster_group, a.cluster_group) AS cluster_group
FROM attackers a LEFT JOIN (distances d JOIN risk_scores r USING (ip_id)) USING (ip_id)
