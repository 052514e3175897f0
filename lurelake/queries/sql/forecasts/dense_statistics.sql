-- Statistics of each series in the table dense(series, hour_start, attack_volume).
WITH lists AS (
    SELECT series, max(hour_start) AS last_hour, count(*) AS hours,
           2 / (least(12, greatest(3, count(*))) + 1) AS alpha,
           list(attack_volume::DOUBLE ORDER BY hour_start DESC) AS newest_first
    FROM dense
    GROUP BY series
)
SELECT series, last_hour, hours,
       list_avg(newest_first) AS overall_mean,
       list_avg(newest_first[1:6]) AS recent,
       coalesce(list_avg(newest_first[7:12]), recent) AS previous,
       recent - previous AS trend,
       list_reduce(list_reverse(newest_first), lambda e, x: alpha * x + (1 - alpha) * e) AS ewma,
       greatest(1, sqrt(list_avg(newest_first[1:24])), list_stddev_samp(newest_first[1:24]))
           AS error_scale
FROM lists
