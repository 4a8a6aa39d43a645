WITH /*json_records*/
SELECT client_ip, domain, time, target_ip, rcode, query_type, authority_record, add_msg, dns_ip FROM json_records
