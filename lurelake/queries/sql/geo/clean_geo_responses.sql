SELECT query_ip AS src_ip,
       CASE coalesce(country, '') WHEN '' THEN 'Unknown'
                                  WHEN 'The Netherlands' THEN 'Netherlands'
                                  ELSE country END AS country,
       coalesce(country_code, '') AS country_code,
       coalesce(nullif(city, ''), 'Unknown') AS city,
       try_cast(lat::VARCHAR AS DECIMAL(10, 6)) AS latitude,
       try_cast(lon::VARCHAR AS DECIMAL(10, 6)) AS longitude,
       coalesce(nullif(isp, ''), 'Unknown') AS isp,
       coalesce(nullif(org, ''), 'Unknown') AS organization,
       coalesce(nullif(as_name, ''), 'Unknown') AS asn
FROM geo_responses
WHERE status = 'success' AND query_ip IS NOT NULL
QUALIFY response_id = max(response_id) OVER (PARTITION BY query_ip)
