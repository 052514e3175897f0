-- The rows of the newest forecast run.
SELECT * FROM predictions
WHERE forecast_run_id IS NOT NULL
QUALIFY forecast_run_id
        = first(forecast_run_id) OVER (ORDER BY created_at DESC NULLS LAST, prediction_id DESC)
