WITH /*json_records*/
SELECT client_ip || domain || time AS id, client_ip, domain, time, target_ip,
       CASE WHEN regexp_full_match(rcode, '-?[0-9]+') THEN coalesce(TRY_CAST(rcode AS INTEGER), 99) ELSE 99 END AS rcode,
       query_type, authority_record, add_msg, dns_ip, year, month, day
FROM json_ods
