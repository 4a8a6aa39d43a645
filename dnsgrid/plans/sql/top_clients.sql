SELECT client_ip, count(*) AS cnt
FROM dns_ods GROUP BY client_ip
ORDER BY cnt DESC, client_ip ASC NULLS LAST LIMIT 10
