WITH /*json_records*/, /*pipe_records*/,
records AS (
  SELECT msg_offset, client_ip, domain, time FROM json_records
  UNION ALL SELECT msg_offset, client_ip, domain, time FROM pipe_records
),
events AS (
  SELECT client_ip, lower(domain) AS domain, ev FROM (
    SELECT r.*, m.kafka_ts,
           CASE WHEN regexp_full_match(r.time, '[0-9]{14}') THEN try_strptime(r.time, '%Y%m%d%H%M%S') END AS ev
    FROM records r JOIN dns_messages m ON m.msg_offset = r.msg_offset)
  WHERE epoch_us(kafka_ts) - epoch_us(ev) BETWEEN 0 AND 10800000000
),
opened AS (
  SELECT *, CASE WHEN ev - lag(ev) OVER (PARTITION BY client_ip ORDER BY ev) <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS opens
  FROM events
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY client_ip ORDER BY ev, opens DESC ROWS UNBOUNDED PRECEDING) AS session FROM opened
)
SELECT client_ip, min(ev) AS session_start, max(ev) AS session_end, count(*) AS requests, count(DISTINCT domain) AS domains
FROM numbered GROUP BY client_ip, session
