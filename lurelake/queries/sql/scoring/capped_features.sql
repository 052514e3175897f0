-- uses: attacker_features
SELECT ip_id,
       least(COLUMNS(* EXCLUDE (ip_id, src_ip))::DOUBLE,
             quantile_cont(COLUMNS(* EXCLUDE (ip_id, src_ip))::DOUBLE, 0.99) OVER ()) AS '\0'
FROM attacker_features
