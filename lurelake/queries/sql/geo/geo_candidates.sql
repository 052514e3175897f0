-- uses: public_addresses
SELECT src_ip, last_seen,
       row_number() OVER (ORDER BY last_seen DESC NULLS LAST, src_ip) AS row_no,
       (row_no + 99) // 100 AS batch_no
FROM attackers JOIN public_addresses USING (ip_id, src_ip)
WHERE is_public AND coalesce(country, '') IN ('', 'Unknown')
