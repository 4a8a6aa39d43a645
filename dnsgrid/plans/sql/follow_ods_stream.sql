SELECT client_ip, domain, time, target_ip, rcode, query_type, authority_record, add_msg, dns_ip, year, month, day
FROM dns_ods
