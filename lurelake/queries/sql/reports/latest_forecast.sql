-- uses: latest_run
WITH legacy_predictions AS (SELECT * FROM predictions WHERE NOT EXISTS (FROM latest_run))
SELECT row_number() OVER (ORDER BY coalesce(horizon_hours, 999999), hour_target, prediction_id)
           AS row_no,
       prediction_id, hour_target AS target_time, predicted_volume, forecast_run_id, horizon_hours,
       model_name, confidence_lower, confidence_upper, risk_level, note, created_at
FROM latest_run
QUALIFY row_no <= 24
UNION ALL
SELECT * FROM (${latest_forecast_old_layout})
