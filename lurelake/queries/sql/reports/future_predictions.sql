-- uses: latest_run
SELECT row_number() OVER (ORDER BY hour_target, prediction_id) AS row_no,
       hour_target AS predicted_hour, horizon_hours, predicted_volume AS predicted_attacks,
       confidence_lower AS low_estimate, confidence_upper AS high_estimate, risk_level, model_name
FROM latest_run
WHERE hour_target > TIMESTAMP '2025-03-28 23:50:00'
QUALIFY row_no <= 24
