-- Each network of the table network_texts around each address of the table address_texts.
WITH addresses AS (${address_values}),
     starts AS (
         WITH address_texts AS (SELECT split_part(network, '/', 1) AS address FROM network_texts)
         SELECT * FROM (${address_values})
     ),
     networks AS (
         SELECT n.*, ip_version, value AS first_value,
                try_cast(regexp_extract(network, '^[^/]+/(\d{1,3})$', 1) AS INTEGER)
                    AS prefix_length,
                if(ip_version = 4, 32, 128) - prefix_length AS host_bits,
                CASE WHEN host_bits >= 0
                     THEN ~0::UHUGEINT >> (128 - host_bits)::UHUGEINT END AS host_mask
         FROM network_texts n JOIN starts ON address = split_part(network, '/', 1)
     )
SELECT a.address, n.*
FROM addresses a
JOIN networks n ON a.value BETWEEN n.first_value AND (n.first_value | n.host_mask)
WHERE a.ip_version = n.ip_version AND (n.first_value & n.host_mask) = 0
