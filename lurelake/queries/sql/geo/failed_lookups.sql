-- uses: geo_candidates
SELECT query_ip AS src_ip, coalesce(message, 'lookup failed') AS message, count(*) AS failures
FROM geo_responses SEMI JOIN geo_candidates ON geo_candidates.src_ip = query_ip
WHERE status IS DISTINCT FROM 'success'
GROUP BY ALL
