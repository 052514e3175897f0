-- uses: baseline_forecast
SELECT * FROM predictions
UNION ALL BY NAME
SELECT *,
       horizon_hours + (SELECT coalesce(max(prediction_id), 0) FROM predictions) AS prediction_id,
       '00000000-0000-4000-8000-000000000001' AS forecast_run_id, 'weighted_baseline' AS model_name,
       'Baseline requested.' AS note, TIMESTAMP '2025-03-28 23:50:00' AS created_at
FROM baseline_forecast
