WITH /*json_records*/,
keyed AS (
  SELECT client_ip || domain || time AS id, *,
         row_number() OVER (PARTITION BY client_ip || domain || time ORDER BY msg_offset DESC) AS rn
  FROM json_records
)
SELECT id, client_ip, domain, time, target_ip, rcode, query_type, authority_record, add_msg, dns_ip
FROM keyed WHERE rn = 1
