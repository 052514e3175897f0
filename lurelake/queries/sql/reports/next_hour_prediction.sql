-- uses: latest_run
SELECT hour_target, predicted_volume AS predicted_attacks_next_hour
FROM latest_run
ORDER BY hour_target <= TIMESTAMP '2025-03-28 23:50:00',
         abs(epoch(hour_target - TIMESTAMP '2025-03-28 23:50:00')), prediction_id
LIMIT 1
