-- uses: attackers_page
SELECT row_no, ip_address, risk_score, cluster_group FROM attackers_page WHERE row_no <= 10
