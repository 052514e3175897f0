-- uses: log_risk_features
SELECT * EXCLUDE (risk_score) REPLACE (total_duration::BIGINT AS total_duration)
FROM log_risk_features
