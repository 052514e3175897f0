-- uses: log_risk_features log_countries
SELECT row_number() OVER (ORDER BY risk_score DESC, total_sessions DESC, src_ip) AS row_no,
       src_ip, country, risk_score, total_sessions, total_commands, success_rate
FROM log_risk_features JOIN log_countries USING (src_ip)
QUALIFY row_no <= 100
