SELECT * FROM predictions
UNION ALL BY NAME
SELECT * FROM legacy_predictions ANTI JOIN predictions USING (prediction_id)
