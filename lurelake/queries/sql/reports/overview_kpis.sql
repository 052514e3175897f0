-- uses: active_threats attackers_page latest_forecast
SELECT (SELECT count(*) FROM active_threats) AS active_threats,
       (SELECT coalesce(round_even(sum(risk_score * 100) / (10 * count(risk_score)), 0) / 10, 0)
        FROM attackers_page)::DECIMAL(5, 1) AS average_risk,
       (SELECT count(DISTINCT cluster_group) FROM attackers) AS risk_clusters,
       (SELECT coalesce(first(predicted_volume ORDER BY target_time, prediction_id), 0)
        FROM latest_forecast) AS next_hour_prediction
