SELECT count(*) AS cnt FROM dns_ods WHERE length(target_ip) < 7
