-- uses: hourly_volume
WITH scaled AS (
    SELECT hour_start,
           coalesce((attack_volume - min(attack_volume) OVER ())
                    / nullif(max(attack_volume) OVER () - min(attack_volume) OVER (), 0),
                    0) AS label
    FROM hourly_volume
)
SELECT hour_start,
       list(label) OVER (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS history,
       label
FROM scaled
QUALIFY len(history) = 24
