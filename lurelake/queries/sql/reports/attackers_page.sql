SELECT row_number() OVER (ORDER BY risk_score DESC NULLS LAST, src_ip) AS row_no,
       (row_no - 1) // 50 * 50 AS page_offset,
       ip_id, src_ip AS ip_address, first_seen, last_seen, country, cluster_group, risk_score
FROM attackers
QUALIFY row_no <= 100
