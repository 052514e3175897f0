-- uses: capped_features
SELECT ip_id,
       coalesce((COLUMNS(* EXCLUDE (ip_id)) - avg(COLUMNS(* EXCLUDE (ip_id))) OVER ())
                / nullif(stddev_pop(COLUMNS(* EXCLUDE (ip_id))) OVER (), 0), 0) AS '\0'
FROM capped_features
