-- uses: hourly_volume
WITH dense AS (SELECT 'all' AS series, * FROM hourly_volume)
SELECT * EXCLUDE (series, expected_volume) FROM (${dense_forecast})
UNION ALL
SELECT h::INTEGER, TIMESTAMP '2025-03-28 23:00:00' + to_hours(h), 0, 0, 1, 'Low'
FROM range(1, 25) AS horizons(h)
WHERE NOT EXISTS (FROM dense)
