SELECT client_ip, target_ip, substring(time, 9, 2) AS h, count(*) AS cnt FROM dns_ods
GROUP BY client_ip, target_ip, h
ORDER BY cnt DESC, client_ip ASC NULLS LAST, target_ip ASC NULLS LAST, h ASC NULLS LAST LIMIT 10
