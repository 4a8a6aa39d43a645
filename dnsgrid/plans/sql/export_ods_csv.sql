SELECT nullif(client_ip, '') AS client_ip, nullif(domain, '') AS domain, nullif(time, '') AS time,
       nullif(target_ip, '') AS target_ip, nullif(rcode, '') AS rcode, nullif(query_type, '') AS query_type,
       nullif(authority_record, '') AS authority_record, nullif(add_msg, '') AS add_msg, nullif(dns_ip, '') AS dns_ip,
       nullif(year, '') AS year, nullif(month, '') AS month, nullif(day, '') AS day
FROM dns_ods
