SELECT * FROM dns_ods WHERE year = '2026' AND month = '03' AND day = '01'
ORDER BY time ASC, client_ip ASC NULLS LAST, domain ASC NULLS LAST, target_ip ASC NULLS LAST, rcode ASC NULLS LAST,
         query_type ASC NULLS LAST, authority_record ASC NULLS LAST, add_msg ASC NULLS LAST, dns_ip ASC NULLS LAST,
         year ASC NULLS LAST, month ASC NULLS LAST, day ASC NULLS LAST
LIMIT 20
