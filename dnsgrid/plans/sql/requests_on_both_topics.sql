WITH /*json_records*/, /*pipe_records*/,
records AS (
  SELECT 'json' AS side, msg_offset, client_ip, domain, query_type, time FROM json_records
  UNION ALL SELECT 'pipe', msg_offset, client_ip, domain, query_type, time FROM pipe_records
),
events AS (
  SELECT side, msg_offset, client_ip, lower(domain) AS domain, query_type, ev FROM (
    SELECT r.*, m.kafka_ts,
           CASE WHEN regexp_full_match(r.time, '[0-9]{14}') THEN try_strptime(r.time, '%Y%m%d%H%M%S') END AS ev
    FROM records r JOIN dns_messages m ON m.msg_offset = r.msg_offset)
  WHERE epoch_us(kafka_ts) - epoch_us(ev) BETWEEN 0 AND 10800000000
)
SELECT j.msg_offset AS json_offset, p.msg_offset AS pipe_offset, j.client_ip, j.domain, j.query_type,
       CAST(epoch(p.ev) - epoch(j.ev) AS BIGINT) AS seconds
FROM events j JOIN events p ON j.client_ip = p.client_ip AND j.domain = p.domain AND j.query_type = p.query_type
WHERE j.side = 'json' AND p.side = 'pipe' AND abs(epoch(p.ev) - epoch(j.ev)) <= 10
