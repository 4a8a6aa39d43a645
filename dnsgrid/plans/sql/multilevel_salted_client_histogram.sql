WITH listed AS (SELECT DISTINCT regexp_replace(address, '^\s+|\s+$', '', 'g') AS address FROM watchlist WHERE kind = 'target')
SELECT target_ip, client_ip, count(*) AS cnt FROM dns_ods
WHERE length(target_ip) >= 7 AND target_ip IN (SELECT address FROM listed)
GROUP BY target_ip, client_ip
