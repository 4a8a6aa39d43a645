WITH /*json_records*/, /*pipe_records*/,
live AS (
  SELECT msg_offset, lower(domain) AS domain, client_ip FROM json_records
  UNION ALL SELECT msg_offset, lower(domain), client_ip FROM pipe_records
)
SELECT domain, min(msg_offset) AS first_offset, arg_min(client_ip, msg_offset) AS first_client, count(*) AS cnt
FROM live WHERE domain <> '' AND domain NOT IN (SELECT lower(domain) FROM dns_ods WHERE domain IS NOT NULL)
GROUP BY domain
