SELECT row_number() OVER (ORDER BY hour_target DESC, prediction_id) AS row_no,
       prediction_id, hour_target AS target_time, predicted_volume,
       NULL::VARCHAR AS forecast_run_id, NULL::INTEGER AS horizon_hours,
       NULL::VARCHAR AS model_name, NULL::BIGINT AS confidence_lower,
       NULL::BIGINT AS confidence_upper, NULL::VARCHAR AS risk_level,
       NULL::VARCHAR AS note, created_at
FROM legacy_predictions
QUALIFY row_no <= 24
